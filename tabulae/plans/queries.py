"""Queries over one data folder holding ``nt_lines``, ``nt_deliveries``,
``namespaces`` and ``bgp_queries`` Parquet tables.

Each function takes (spark, data_dir) and returns a DataFrame; predicate
sets are returned as sorted, space-joined text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.operators import approx, design, naming, patterns, profile, reports, row_bounds, tables
from tabulae.operators.profile import props_text
from tabulae.plans import university_queries as uq
from tabulae.plans.graph_profile import GraphProfile
from tabulae.plans.layouts import TableSpec, ColumnSpec, in_memory_store
from tabulae.session import run_folder
from tabulae.sources import ntriples, storage

UB = uq.UB
EMAIL = uq.ub("emailAddress")
TAKES_COURSE = uq.ub("takesCourse")
ADVISOR = uq.ub("advisor")


def _graph(spark: SparkSession, data_dir: str, **params) -> GraphProfile:
    return GraphProfile.from_folder(spark, data_dir, **params)


def _namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/namespaces.parquet")


def layout_output(layout: DataFrame) -> DataFrame:
    return layout.select("position", "table_name", "kind", "origin", props_text("props").alias("props"))


# Ingest --------------------------------------------------------------------
def read_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).keyed_triples


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ntriples.malformed_lines(_graph(spark, data_dir).lines)


# Profile -------------------------------------------------------------------
def predicate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).usage


def subject_property_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).property_sets


def property_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).set_counts.select(props_text().alias("props"), "exact_count")


def containment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).containment.select(props_text().alias("props"), "exact_count", "contained_count")


def support_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.support_total(_graph(spark, data_dir).containment)


def cluster_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cluster_support(_graph(spark, data_dir).containment).select(
        props_text().alias("props"), "support"
    )


def frequent_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.frequent_clusters(_graph(spark, data_dir).containment).select(
        props_text().alias("props"), "support"
    )


def ranked_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).clusters.select("rank", props_text().alias("props"), "support")


def predicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).stats


# Design --------------------------------------------------------------------
def clustered_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return design.clustered_predicates(_graph(spark, data_dir).clusters)


def unclustered_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return design.unclustered_predicates(g.predicates, g.clusters)


def predicate_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return design.predicate_cluster_counts(g.clusters, g.residual)


def cluster_null_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return design.cluster_null_stats(g.clusters, g.usage).select(props_text().alias("props"), "null_ratio")


def isolated_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).isolated.select(props_text().alias("props"))


def residual_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).residual.select("rank", props_text().alias("props"), "support")


def least_used_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return design.least_used_predicate(g.clusters, g.usage).select(props_text().alias("props"), "p", "usage")


def disjoint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return design.disjoint_clusters(_graph(spark, data_dir).residual).select("rank", props_text().alias("props"))


def distinct_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    candidates = design.candidate_tables(g.predicates, g.usage, g.clusters)
    return design.distinct_tables(candidates).select(props_text().alias("props"), "origin")


def design_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_output(_graph(spark, data_dir).layout)


def null_bounded_layout(spark: SparkSession, data_dir: str, max_null_pct: float = 30) -> DataFrame:
    return layout_output(_graph(spark, data_dir, max_null_pct=max_null_pct).layout)


def layout_predicate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    placed = tables.layout_predicates(g.layout)
    per_predicate = placed.groupBy("p").agg(
        F.min("table_name").alias("table_name"), F.count(F.lit(1)).alias("n_tables")
    )
    return g.predicates.join(per_predicate, "p", "left").select(
        "p",
        F.when(F.col("n_tables") == 1, F.col("table_name")).alias("table_name"),
        F.coalesce("n_tables", F.lit(0)).cast("bigint").alias("n_tables"),
    )


def layout_null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored NULL cells per designed table, counted from the distinct triples."""
    g = _graph(spark, data_dir)
    placed = tables.layout_predicates(g.layout)
    cells = g.graph.join(placed, "p")
    binary = (
        cells.filter(F.col("kind") == "binary")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("table_name", "n_rows", F.lit(1).alias("n_value_columns"), F.lit(0).cast("bigint").alias("n_null_cells"))
    )
    per_subject = cells.filter(F.col("kind") == "nary").select("table_name", "s", "p").distinct()
    filled = per_subject.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_cells"))
    rows = per_subject.select("table_name", "s").distinct().groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    widths = g.layout.filter(F.col("kind") == "nary").select(
        "table_name", F.size("props").alias("n_value_columns")
    )
    nary = rows.join(filled, "table_name").join(widths, "table_name").select(
        "table_name",
        "n_rows",
        "n_value_columns",
        (F.col("n_rows") * F.col("n_value_columns") - F.col("n_cells")).cast("bigint").alias("n_null_cells"),
    )
    both = binary.unionByName(nary)
    share = F.col("n_null_cells") / (F.col("n_rows") * (F.col("n_value_columns") + 1))
    return both.select("table_name", "n_rows", "n_value_columns", "n_null_cells", share.alias("null_share"))


def wide_table_column_density(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    n_subjects = g.graph.select("s").distinct().agg(F.count(F.lit(1))).scalar()
    per_predicate = g.graph.select("p", "s").distinct().groupBy("p").agg(F.count(F.lit(1)).alias("n_non_null"))
    return per_predicate.join(g.column_names, "p").select(
        "column_name", "n_non_null", (F.col("n_non_null") / n_subjects).alias("density")
    )


# Names ---------------------------------------------------------------------
def predicate_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir).column_names


def column_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return naming.column_name_collisions(_graph(spark, data_dir).predicates)


def predicate_prefixed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return naming.predicate_prefixed_names(_graph(spark, data_dir).predicates, _namespaces(spark, data_dir))


def namespace_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return naming.namespace_usage(_graph(spark, data_dir).usage, _namespaces(spark, data_dir))


# Tables --------------------------------------------------------------------
def binary_table(spark: SparkSession, data_dir: str, predicate: str = TAKES_COURSE) -> DataFrame:
    return tables.binary_table(_graph(spark, data_dir).triples, predicate)


def binary_table_single(spark: SparkSession, data_dir: str, predicate: str = EMAIL) -> DataFrame:
    return tables.binary_table_single(_graph(spark, data_dir).graph, predicate)


def binary_table_array(spark: SparkSession, data_dir: str, predicate: str = TAKES_COURSE) -> DataFrame:
    return tables.binary_table_array(_graph(spark, data_dir).graph, predicate)


def property_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, email and telephone pivoted; the name column keeps one value."""
    g = _graph(spark, data_dir)
    chosen = [uq.ub("name"), EMAIL, uq.ub("telephone")]
    names = {r["p"]: r["column_name"] for r in g.column_names.filter(F.col("p").isin(chosen)).collect()}
    columns = {p: names.get(p, naming_base(p)) for p in chosen}
    return tables.property_table(g.graph, columns, scalar=[uq.ub("name")])


def naming_base(predicate: str) -> str:
    """Column base name of a predicate that does not occur in the graph."""
    inner = predicate[1:-1] if predicate.startswith("<") and predicate.endswith(">") else predicate
    return re.sub(r"[^A-Za-z0-9_]", "_", inner)


def wide_property_table(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return tables.wide_property_cells(g.subject_predicates_objects, g.column_names)


def vertical_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return tables.vertical_partitions(g.graph, g.column_names)


def route_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return tables.route_triples(g.triples, g.layout)


def subject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.subject_records(_graph(spark, data_dir).subject_predicates_objects)


# Patterns ------------------------------------------------------------------
def _graph_match(spark: SparkSession, data_dir: str, query) -> DataFrame:
    select, pats = query
    store = patterns.graph_store(_graph(spark, data_dir).graph_for(pats))
    return patterns.match_patterns(store, pats, select)


def match_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph_match(spark, data_dir, (["?X", "?Y"], [patterns.Pattern("?X", ADVISOR, "?Y")]))


def match_property_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-pattern star answered from one property table with no join."""
    g = _graph(spark, data_dir)
    select, pats = uq.PROFESSOR_CONTACT_ROW
    preds = sorted({p.p for p in pats})
    rows = g.column_names.filter(F.col("p").isin(preds)).collect()
    names = {r["p"]: r["column_name"] for r in rows}
    spec = TableSpec(
        "pt_star", "nary", [ColumnSpec(p, names.get(p, naming_base(p)), True) for p in preds]
    )
    store = in_memory_store(spark, g.graph_for(pats), [spec])
    return patterns.match_patterns(store, pats, select)


def q1_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph_match(spark, data_dir, uq.GRADUATE_TRIANGLE)


def q2_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph_match(spark, data_dir, uq.PROFESSOR_STAR)


def q3_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph_match(spark, data_dir, uq.STUDENT_SNOWFLAKE)


def q4_multivalued_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph_match(spark, data_dir, uq.ADVISOR_COURSE_TRIANGLE)


def q5_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph_match(spark, data_dir, uq.CHAIR_CHAIN)


# Reports -------------------------------------------------------------------
def duplicate_triple_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_triple_report(_graph(spark, data_dir).keyed_triples)


def object_term_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.object_term_kinds(_graph(spark, data_dir).graph)


def invalid_typed_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invalid_typed_literals(_graph(spark, data_dir).graph)


def language_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.language_tag_profile(_graph(spark, data_dir).graph)


def class_instance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_instance_counts(_graph(spark, data_dir).graph)


def hot_subjects_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return reports.hot_subjects_top_k(_graph(spark, data_dir).graph, k)


def oversized_cells_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    g = _graph(spark, data_dir)
    return reports.oversized_cells_top_k(g.subject_predicates_objects, g.layout, k)


def subject_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subject_degree_histogram(_graph(spark, data_dir).graph)


def predicate_object_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.predicate_object_links(_graph(spark, data_dir).graph)


def predicate_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.predicate_cooccurrence(_graph(spark, data_dir).set_counts)


def hot_predicate_split(spark: SparkSession, data_dir: str, max_row_bytes: int = 4096) -> DataFrame:
    """Predicates of the shop catalogue that need binary tables, for they would oversize rows of property tables."""
    g = GraphProfile(ntriples.load_lines(spark, f"{data_dir}/shop_lines.parquet"))
    return row_bounds.oversized_predicates(g.graph, g.layout, max_row_bytes)


def missing_expected_properties(spark: SparkSession, data_dir: str, min_share_pct: int = 99) -> DataFrame:
    """Subjects that lack a predicate which nearly all others of their class have: facts probably lost."""
    sets = reports.typed_property_sets(_graph(spark, data_dir).subject_predicates_objects)
    return reports.missing_expected_properties(storage.stage(sets, f"{run_folder(spark, 'typed_sets')}/subjects"), min_share_pct)


def miscased_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that pattern queries miss, for they spell a subject's IRI with other capitals."""
    return reports.miscased_links(_graph(spark, data_dir).graph)


def graph_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classes that the graph links by each predicate, and their attributes: a guide to writing pattern queries."""
    root = run_folder(spark, "schema")
    parsed = storage.stage(_graph(spark, data_dir).subject_predicates_objects, f"{root}/parsed")
    # Ranges keep a subject's triples together, which compress far better than scattered ones, here and in later joins.
    return reports.graph_schema(storage.stage(parsed.repartitionByRange("s", "p", "o").distinct(), f"{root}/graph"))


# Estimates -----------------------------------------------------------------
def approx_predicate_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_predicate_cardinalities(_graph(spark, data_dir).subject_predicates_objects)


def approx_distinct_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_triples(_graph(spark, data_dir).subject_predicates_objects)


def approx_property_set_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _graph(spark, data_dir)
    return approx.approx_property_set_shares(g.subject_predicates).select(
        props_text().alias("props"), "est_share"
    )


def frequent_predicate_itemsets(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    g = _graph(spark, data_dir)
    return approx.frequent_predicate_itemsets(g.set_counts, min_share).select(
        props_text().alias("props"), "n_subjects", "share"
    )
