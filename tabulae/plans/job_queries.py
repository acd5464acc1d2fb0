"""Jobs over one data folder, each writing under a fresh folder of the
checkpoint root (``spark.checkpoint.dir``) and returning what it stored."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.operators import naming
from tabulae.operators.merging import merged_graph, read_ntriples, write_ntriples
from tabulae.operators.patterns import graph_store
from tabulae.operators.row_bounds import subject_record_chunks as record_chunks
from tabulae.plans import bounded_tables, delivery_jobs, jobs, layout_refresh, layout_tuning, query_timing, reduced_tables, triple_history
from tabulae.plans.graph_profile import TASK_ROWS, GraphProfile
from tabulae.session import run_folder
from tabulae.sources import databases, storage
from tabulae.sources.deliveries import current_copies, load_deliveries
from tabulae.sources.ntriples import load_lines, parsed_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lines(spark, f"{data_dir}/nt_lines.parquet")


def _graph(spark: SparkSession, data_dir: str, **params) -> GraphProfile:
    """A profile over a stored parse of the lines.

    These jobs read the triples several times (profile, statistics, routed
    tables); parsing once and storing the result in the checkpoint folder
    replaces every later regular-expression pass with a Parquet scan.
    """
    staged = storage.stage(parsed_lines(_lines(spark, data_dir)), f"{run_folder(spark, 'parsed')}/lines", file_rows=TASK_ROWS)
    return GraphProfile(parsed=staged, **params)


def _bgp(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/bgp_queries.parquet")


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_deliveries(spark, f"{data_dir}/nt_deliveries.parquet")


def triple_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.write_triple_table(_graph(spark, data_dir).triples, f"{run_folder(spark, 'triple_table')}/triples")


def export_binary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    triples = g.stored_triples  # first, since predicates are then counted from them
    prefixed = naming.predicate_prefixed_names(g.predicates, spark.read.parquet(f"{data_dir}/namespaces.parquet"))
    return jobs.export_binary_text(triples, g.layout, prefixed, f"{run_folder(spark, 'binary_text')}/tables")


def subject_records_io(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return jobs.write_subject_records(g.subject_predicates_objects, f"{run_folder(spark, 'subject_records')}/records")


def subject_record_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject records in rows of at most 1,000 pairs, stored and read back."""
    root = run_folder(spark, "record_chunks")
    distinct = storage.stage(GraphProfile(_lines(spark, data_dir)).graph, f"{root}/graph")
    return storage.stage(record_chunks(distinct), f"{root}/records")


def _designed(spark: SparkSession, data_dir: str, name: str) -> tuple[GraphProfile, jobs.WrittenLayout]:
    g = _graph(spark, data_dir)
    return g, jobs.write_layout_tables(g, jobs.designed_specs(g), f"{run_folder(spark, name)}/tables")


def write_binary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    _, written = _designed(spark, data_dir, "binary_tables")
    return jobs.binary_rows(spark, written)


def write_property_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    _, written = _designed(spark, data_dir, "property_tables")
    return jobs.unpivot_cells(spark, written)


def profile_io(spark: SparkSession, data_dir: str) -> DataFrame:
    saved = jobs.save_profile(_graph(spark, data_dir), f"{run_folder(spark, 'profile')}/profile")
    return saved["layout"]


def design_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.design_layout_job(_lines(spark, data_dir), run_folder(spark, "design"))


def load_layout_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_layout_tables_job(_graph(spark, data_dir), f"{run_folder(spark, 'layout_tables')}/tables")


def load_bounded_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop catalogue in tables with few NULLs and no property row over 4,096 bytes."""
    root = run_folder(spark, "bounded_tables")
    parsed = storage.stage(parsed_lines(load_lines(spark, f"{data_dir}/shop_lines.parquet")), f"{root}/parsed")
    return bounded_tables.load_bounded_tables(GraphProfile(parsed=parsed, max_null_pct=30), root)


def load_baseline_layouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_baseline_layouts_job(_graph(spark, data_dir), f"{run_folder(spark, 'baselines')}/layouts")


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    _, written = _designed(spark, data_dir, "registered")
    return jobs.register_tables(spark, written.paths)


def export_import_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _, written = _designed(spark, data_dir, "export_import")
    return jobs.export_import_tables(spark, written.paths, run_folder(spark, "exports"))


def unpivot_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    g, written = _designed(spark, data_dir, "roundtrip")
    return jobs.unpivot_roundtrip_check(g, written)


def answer_queries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "answers")
    return jobs.answer_queries_job(_graph(spark, data_dir), _bgp(spark, data_dir), f"{root}/tables", f"{root}/results")


def compare_layouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    comparison, _ = jobs.compare_layouts_job(_graph(spark, data_dir), _bgp(spark, data_dir), run_folder(spark, "compare"))
    return comparison


def layout_query_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each stored query takes on each of the four written layouts."""
    return query_timing.layout_query_seconds(_graph(spark, data_dir), _bgp(spark, data_dir), run_folder(spark, "query_seconds"))


def layout_storage_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.layout_storage_bytes(_graph(spark, data_dir), run_folder(spark, "storage_bytes"))


def query_join_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_tuning.layout_join_counts(_graph(spark, data_dir), _bgp(spark, data_dir))


def tune_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layouts under 20 pairs of support and NULL thresholds, to choose from before loading."""
    return layout_tuning.tune_layout(_graph(spark, data_dir), _bgp(spark, data_dir), run_folder(spark, "tuning"))


def match_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored query answered over the distinct triples that their constants admit."""
    g = GraphProfile(_lines(spark, data_dir))
    stored = jobs.collect_queries(_bgp(spark, data_dir))
    return jobs.match_stored_queries(graph_store(g.graph_for([p for q in stored for p in q.patterns])), stored)


def join_reduced_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parts of binary tables can join each other; the small ones are stored, and the stored queries answered from them."""
    return reduced_tables.join_reduced_tables(GraphProfile(_lines(spark, data_dir)).graph, _bgp(spark, data_dir), run_folder(spark, "reduced_tables"))


def ingest_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_jobs.ingest_deliveries(_lines(spark, data_dir), _deliveries(spark, data_dir), run_folder(spark, "ingest"))


def _monthly(spark: SparkSession, data_dir: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """(lines, deliveries) by the calendar month in which files arrived."""
    lines = _lines(spark, data_dir)
    deliveries = _deliveries(spark, data_dir).withColumn("month", F.date_trunc("month", "delivered_at"))
    for month in [r["month"] for r in deliveries.select("month").distinct().orderBy("month").collect()]:
        batch = deliveries.filter(F.col("month") == F.lit(month)).drop("month")
        yield lines.join(batch.select("delivery_id"), "delivery_id", "left_semi"), batch


def upsert_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries merged in arrival order, one calendar month of delivered_at per merge."""
    root = run_folder(spark, "current_files")
    for lines, deliveries in _monthly(spark, data_dir):
        delivery_jobs.merge_deliveries(lines, deliveries, root)
    return delivery_jobs.current_file_summary(spark, root)


def refresh_layout_tables_job(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """The designed tables brought up to date month by month; a row for each stored table."""
    root = run_folder(spark, "refreshed_tables")
    for lines, deliveries in _monthly(spark, data_dir):
        layout_refresh.apply_deliveries(lines, deliveries, root, buckets)
    return layout_refresh.table_report(layout_refresh.LayoutState(spark, root))


def triple_history_job(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """When each file's current copies held each triple, recorded month by month."""
    root = run_folder(spark, "triple_history")
    for lines, deliveries in _monthly(spark, data_dir):
        triple_history.record_deliveries(lines, deliveries, root, buckets)
    return triple_history.history(spark, root)


def merge_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current copies of all files as one graph, written as N-Triples text and parsed back."""
    path = f"{run_folder(spark, 'merged_graph')}/ntriples"
    current = current_copies(_deliveries(spark, data_dir)).select("delivery_id")
    write_ntriples(merged_graph(parsed_lines(_lines(spark, data_dir).join(current, "delivery_id", "left_semi"))), path)
    return read_ntriples(spark, path, distinct=True)


def publish_database_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The designed tables published as database ``layout``, exported, and restored as ``layout_restored``."""
    _, written = _designed(spark, data_dir, "published")
    root = run_folder(spark, "databases")
    described = {t.name: [("s", None), *((c.column, c.predicate) for c in t.columns)] for t in written.specs}
    databases.publish(written.tables(spark), described, f"{root}/stored", "layout")
    databases.export(spark, f"{root}/stored", "layout", f"{root}/export")
    databases.restore(spark, f"{root}/export", "layout", f"{root}/stored", "layout_restored")
    return databases.value_counts(spark, f"{root}/stored", ["layout", "layout_restored"])


def incremental_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile refreshed with successive sets of deliveries; the final layout."""
    root = run_folder(spark, "incremental_profile")
    lines = _lines(spark, data_dir)
    for part in delivery_jobs.arrival_increments(lines):
        delivery_jobs.refresh_profile(parsed_lines(part), root)
    return jobs.layout_rows(delivery_jobs.stored_profile(spark, root)["layout"])
