"""Jobs that write, register and query table layouts.

Every job takes its inputs as DataFrames or paths and an output folder it
owns. Intermediate data is staged under the output folder, which should be
on shared storage; re-running a job overwrites its partial output.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.operators import patterns
from tabulae.operators.patterns import Pattern, Store
from tabulae.operators.profile import props_text
from tabulae.operators.tables import layout_predicates, property_table, subject_records
from tabulae.plans.graph_profile import GraphProfile
from tabulae.plans.layouts import (
    LAYOUT_NAMES,
    TableSpec,
    baseline_specs,
    designed_spec,
    store_for,
)
from tabulae.sources import storage
from tabulae.sources.ntriples import classify_lines, LINE_KEY
from tabulae.functions.terms import MALFORMED, TRIPLE


# Profile and layout --------------------------------------------------------
PROFILE_PARTS = ("usage", "property_sets", "set_counts", "ranked_clusters", "layout")


def save_profile(g: GraphProfile, root: str) -> dict[str, DataFrame]:
    """Write usage, property sets, set counts, ranked clusters and layout; reload them.

    Predicate sets are stored as reports show them, as sorted predicates joined by a space.
    """
    spark = g.spark
    frames = {
        "usage": g.usage,
        "property_sets": g.property_sets,
        "set_counts": g.containment.select(props_text().alias("props"), "exact_count", "contained_count"),
        "ranked_clusters": g.clusters.select("rank", props_text().alias("props"), "support"),
        "layout": layout_rows(g.layout),
    }
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return load_profile(spark, root)


def load_profile(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{root}/{name}") for name in PROFILE_PARTS}


def layout_rows(layout: DataFrame) -> DataFrame:
    return layout.select("position", "table_name", "kind", "origin", props_text("props").alias("props"))


def design_layout_job(lines: DataFrame, root: str, min_support: float = 1, max_null_pct: float | None = None) -> DataFrame:
    """Parse, quarantine, profile and design; store the profile and layout under ``root``.

    The classified lines are staged once, so the quarantine, usage and
    property-set passes all read the stored parse instead of re-parsing.
    Returns the stored layout, read back.
    """
    classified = storage.stage(
        classify_lines(lines).select("delivery_id", "line_no", "line", "status", "s", "p", "o"),
        f"{root}/_stage/classified",
    )
    classified.filter(F.col("status") == MALFORMED).select("delivery_id", "line_no", "line").dropDuplicates(
        LINE_KEY
    ).write.mode("overwrite").parquet(f"{root}/quarantine")
    parsed = classified.filter(F.col("status") == TRIPLE).select("delivery_id", "line_no", "s", "p", "o")
    g = GraphProfile(parsed=parsed, min_support=min_support, max_null_pct=max_null_pct)
    saved = save_profile(g, f"{root}/profile")
    return saved["layout"]


# Layout tables -------------------------------------------------------------
@dataclass
class WrittenLayout:
    """Where the tables of one layout were written."""

    name: str
    specs: list[TableSpec]
    paths: dict[str, str]

    def store(self, spark: SparkSession) -> Store:
        store = store_for(spark, self.specs, self.tables(spark))
        store.stored = True
        return store

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {name: spark.read.parquet(path) for name, path in self.paths.items()}


def _binary_rows(g: GraphProfile, specs: Sequence[TableSpec]) -> DataFrame:
    """table_name, s, o of all binary tables. The stored graph is in the order of predicates, so each table gets few files."""
    routes = g.spark.createDataFrame([(spec.columns[0].predicate, spec.name) for spec in specs], "p string, table_name string")
    return g.stored_graph.join(F.broadcast(routes), "p").select("table_name", "s", "o")


def table_columns(spec: TableSpec) -> tuple[dict[str, str], list[str]]:
    """Column names by predicate, and the predicates whose columns hold one value."""
    return {c.predicate: c.column for c in spec.columns}, [c.predicate for c in spec.columns if not c.is_array]


def write_layout_tables(g: GraphProfile, specs: list[TableSpec], root: str, name: str = "DESIGNED") -> WrittenLayout:
    """Write every table of a layout as its own Parquet dataset under ``root``.

    All binary tables are written once, by one job. Property tables read only their own predicates.
    """
    paths = {spec.name: f"{root}/{spec.name}" for spec in specs}
    for spec in specs:
        if spec.kind == "triples":
            g.numbered_triples.write.mode("overwrite").parquet(paths[spec.name])
    binary = [s for s in specs if s.kind == "binary"]
    if binary:
        _binary_rows(g, binary).write.mode("overwrite").partitionBy("table_name").parquet(f"{root}/binary")
        paths |= {s.name: f"{root}/binary/table_name={s.name}" for s in binary}
    nary = [s for s in specs if s.kind == "nary"]

    def write(spec: TableSpec) -> None:
        # Delivered lines keep a subject's triples together, so for the one table of all predicates tasks send fewer and fuller rows.
        triples = g.stored_graph if len(nary) > 1 else g.subject_predicates_objects
        property_table(triples, *table_columns(spec)).write.mode("overwrite").parquet(paths[spec.name])

    storage.run_all([lambda spec=spec: write(spec) for spec in nary])
    return WrittenLayout(name, specs, paths)


def table_row_counts(spark: SparkSession, written: WrittenLayout) -> DataFrame:
    """table_name, n_rows of every written table, in one job."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, path in written.paths.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def designed_specs(g: GraphProfile) -> list[TableSpec]:
    kinds = g.value_kinds  # first, since it stores the triples that predicates are then counted from
    return designed_spec(g.layout, g.column_names, kinds)


def load_layout_tables_job(g: GraphProfile, root: str) -> DataFrame:
    """Write the designed layout; table_name, kind, n_rows, n_value_columns per table."""
    spark = g.spark
    specs = designed_specs(g)
    written = write_layout_tables(g, specs, root)
    meta = spark.createDataFrame(
        [(s.name, s.kind, s.value_columns) for s in specs], "table_name string, kind string, n_value_columns int"
    )
    return meta.join(table_row_counts(spark, written), "table_name").select(
        "table_name", "kind", "n_rows", "n_value_columns"
    )


def write_baseline_layouts(g: GraphProfile, root: str) -> dict[str, WrittenLayout]:
    """Write the TT, VP and WPT layouts under ``root/<layout>``."""
    kinds = g.value_kinds  # first, as for the designed layout
    specs = baseline_specs(g.column_names, kinds)
    return {name: write_layout_tables(g, specs[name], f"{root}/{name}", name) for name in ("TT", "VP", "WPT")}


def load_baseline_layouts_job(g: GraphProfile, root: str) -> DataFrame:
    """layout, table_name, n_rows for the three comparison layouts."""
    spark = g.spark
    written = write_baseline_layouts(g, root)
    parts = [table_row_counts(spark, w).select(F.lit(name).alias("layout"), "table_name", "n_rows") for name, w in written.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Queries over layouts ------------------------------------------------------
@dataclass
class StoredQuery:
    name: str
    select: list[str]
    patterns: list[Pattern]


def collect_queries(bgp_queries: DataFrame) -> list[StoredQuery]:
    """Query definitions from a bgp_queries table; they are plans, so they go to the driver one by one."""
    return [
        StoredQuery(r["query_name"], list(r["select_vars"]), [Pattern(t["s"], t["p"], t["o"]) for t in r["patterns"]])
        for r in bgp_queries.orderBy("query_name").toLocalIterator()
    ]


def answer(store: Store, query: StoredQuery) -> DataFrame:
    """query_name, binding for one stored query."""
    result = patterns.match_bindings(store, query.patterns, query.select)
    return result.select(F.lit(query.name).alias("query_name"), "binding")


def match_stored_queries(store: Store, queries: Sequence[StoredQuery]) -> DataFrame:
    """query_name, binding for every stored query, as one union of plans."""
    parts = [answer(store, q) for q in queries]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def register_tables(spark: SparkSession, paths: dict[str, str], database: str | None = None) -> DataFrame:
    """Expose stored tables to SQL by name without copying; table_name, n_rows as SQL counts them.

    With ``database``, tables are external catalog tables over the stored
    files, and a table registered before takes the path and columns given now;
    otherwise they are session views.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, path in paths.items():
        if database:
            storage.point_table(spark, f"`{database}`.`{name}`", path)
        else:
            spark.read.parquet(path).createOrReplaceTempView(name.lower())
    listed = [t.name for t in spark.catalog.listTables(database) if t.name in {n.lower() for n in paths}]
    qualified = (lambda n: f"`{database}`.`{n}`") if database else (lambda n: f"`{n}`")
    counts = [spark.sql(f"SELECT '{n}' AS table_name, count(*) AS n_rows FROM {qualified(n)}") for n in sorted(listed)]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def answer_queries_job(g: GraphProfile, bgp_queries: DataFrame, tables_root: str, results_root: str, written: WrittenLayout | None = None) -> DataFrame:
    """Answer every stored query on the designed tables; query_name, n_rows, n_distinct_rows.

    Tables are registered under their names, and each result is written
    under its query name.
    """
    spark = g.spark
    if written is None:
        specs = designed_specs(g)
        written = write_layout_tables(g, specs, tables_root)
    register_tables(spark, written.paths)
    store = store_for(spark, written.specs, {n: spark.table(n.lower()) for n in written.paths})
    store.stored = True
    reports = []
    for q in collect_queries(bgp_queries):
        path = f"{results_root}/{q.name}"
        answer(store, q).select("binding").write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        reports.append(
            stored.agg(
                F.count(F.lit(1)).alias("n_rows"), F.count_distinct("binding").alias("n_distinct_rows")
            ).select(F.lit(q.name).alias("query_name"), "n_rows", "n_distinct_rows")
        )
    out = reports[0]
    for part in reports[1:]:
        out = out.unionByName(part)
    return out


def compare_layouts_job(g: GraphProfile, bgp_queries: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Answer every stored query on the four layouts and compare each with the triple table.

    Returns (comparison, measurements). The comparison has query_name,
    layout, n_rows, agrees; measurements has metric, layout, name, value
    (design and load seconds, stored bytes, seconds per query).
    """
    spark = g.spark
    metrics: list[tuple[str, str, str, float]] = []
    t0 = time.perf_counter()
    specs = designed_specs(g)
    metrics.append(("design_seconds", "DESIGNED", "", time.perf_counter() - t0))
    written: dict[str, WrittenLayout] = {}
    baseline = baseline_specs(g.column_names, g.value_kinds)
    for lname in LAYOUT_NAMES:
        t0 = time.perf_counter()
        layout_specs = specs if lname == "DESIGNED" else baseline[lname]
        written[lname] = write_layout_tables(g, layout_specs, f"{root}/layouts/{lname}", lname)
        metrics.append(("load_seconds", lname, "", time.perf_counter() - t0))
        metrics.append(("stored_bytes", lname, "", float(sum(storage.stored_bytes(spark, p) for p in written[lname].paths.values()))))
    queries = collect_queries(bgp_queries)
    prints: list[DataFrame] = []
    for lname, w in written.items():
        store = w.store(spark)
        for q in queries:
            path = f"{root}/results/{lname}/{q.name}"
            t0 = time.perf_counter()
            answer(store, q).select("binding").write.mode("overwrite").parquet(path)
            metrics.append(("query_seconds", lname, q.name, time.perf_counter() - t0))
            prints.append(
                storage.fingerprint(spark.read.parquet(path)).select(
                    F.lit(q.name).alias("query_name"), F.lit(lname).alias("layout"), "n_rows", "h1", "h2"
                )
            )
    allp = prints[0]
    for part in prints[1:]:
        allp = allp.unionByName(part)
    tt = allp.filter(F.col("layout") == "TT").select(
        "query_name", F.col("n_rows").alias("tt_rows"), F.col("h1").alias("tt_h1"), F.col("h2").alias("tt_h2")
    )
    agrees = (F.col("n_rows") == F.col("tt_rows")) & (F.col("h1").eqNullSafe(F.col("tt_h1"))) & (
        F.col("h2").eqNullSafe(F.col("tt_h2"))
    )
    comparison = allp.join(tt, "query_name").select("query_name", "layout", "n_rows", agrees.alias("agrees"))
    measurements = spark.createDataFrame(metrics, "metric string, layout string, name string, value double")
    measurements.write.mode("overwrite").parquet(f"{root}/measurements")
    return comparison, spark.read.parquet(f"{root}/measurements")


def layout_storage_bytes(g: GraphProfile, root: str) -> DataFrame:
    """layout, n_tables, n_rows, stored_bytes, bytes_per_triple for the four layouts."""
    spark = g.spark
    written = write_baseline_layouts(g, root)
    written["DESIGNED"] = write_layout_tables(g, designed_specs(g), f"{root}/DESIGNED")
    n_triples = g.stored_graph.count()
    rows = []
    counts = []
    for lname, w in written.items():
        size = sum(storage.stored_bytes(spark, p) for p in w.paths.values())
        rows.append((lname, len(w.paths), size, size / n_triples if n_triples else None))
        counts.append(table_row_counts(spark, w).agg(F.sum("n_rows").alias("n_rows")).select(F.lit(lname).alias("layout"), "n_rows"))
    sizes = spark.createDataFrame(rows, "layout string, n_tables int, stored_bytes bigint, bytes_per_triple double")
    allc = counts[0]
    for c in counts[1:]:
        allc = allc.unionByName(c)
    return sizes.join(allc, "layout").select("layout", "n_tables", F.col("n_rows").cast("bigint"), "stored_bytes", "bytes_per_triple")


def unpivot_written(spark: SparkSession, written: WrittenLayout) -> DataFrame:
    """s, p, o from every table of a written layout."""
    parts = []
    for spec in written.specs:
        table = spark.read.parquet(written.paths[spec.name])
        if spec.kind == "triples":
            parts.append(table.select("s", "p", "o"))
        elif spec.kind == "binary":
            parts.append(table.select("s", F.lit(spec.columns[0].predicate).alias("p"), "o"))
        else:
            parts.append(storage.unpivot_table(table, {c.column: (c.predicate, c.is_array) for c in spec.columns}))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def unpivot_roundtrip_check(g: GraphProfile, written: WrittenLayout) -> DataFrame:
    """n_input, n_unpivoted, n_missing, n_extra: stored tables against the distinct triples.

    Triples of both sides are dealt to tasks by ranges before they are compared, so no task
    holds all the triples of the files that it reads.
    """
    back = unpivot_written(g.spark, written).withColumn("is_back", F.lit(True))
    given = g.stored_graph.withColumn("is_back", F.lit(False))
    dealt = given.unionByName(back).repartitionByRange("s", "p", "o")
    both = dealt.groupBy("s", "p", "o").agg(F.bool_or(~F.col("is_back")).alias("given"), F.bool_or("is_back").alias("back"))
    return both.agg(
        F.count_if("given").alias("n_input"),
        F.count_if("back").alias("n_unpivoted"),
        F.count_if(~F.col("back")).alias("n_missing"),
        F.count_if(~F.col("given")).alias("n_extra"),
    )


def unpivot_cells(spark: SparkSession, written: WrittenLayout) -> DataFrame:
    """table_name, s, column_name, objects for every non-NULL cell of the property tables."""
    parts = []
    for spec in written.specs:
        if spec.kind != "nary":
            continue
        table = spark.read.parquet(written.paths[spec.name])
        for c in spec.columns:
            value = F.col(c.column) if c.is_array else F.array(F.col(c.column))
            parts.append(
                table.filter(F.col(c.column).isNotNull()).select(
                    F.lit(spec.name).alias("table_name"), "s", F.lit(c.column).alias("column_name"), value.alias("objects")
                )
            )
    if not parts:
        return spark.createDataFrame([], "table_name string, s string, column_name string, objects array<string>")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def binary_rows(spark: SparkSession, written: WrittenLayout) -> DataFrame:
    """table_name, s, o for every binary table of a written layout."""
    parts = [
        spark.read.parquet(written.paths[s.name]).select(F.lit(s.name).alias("table_name"), "s", "o")
        for s in written.specs
        if s.kind == "binary"
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, s string, o string")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def export_import_tables(spark: SparkSession, paths: dict[str, str], root: str) -> DataFrame:
    """Copy each stored table to ``root/exported`` and restore it from there as <name>_restored.

    A restored table has files of its own under ``root/restored``, so the export may be
    moved or removed. Returns table_name, n_rows, n_rows_restored, same_content; content
    is compared by schema and a bag signature of the rows.
    """
    restored = {name: f"{root}/restored/{name}_restored" for name in paths}

    def copy(name: str) -> None:
        exported = f"{root}/exported/{name}"
        spark.read.parquet(paths[name]).write.mode("overwrite").parquet(exported)
        spark.read.parquet(exported).write.mode("overwrite").parquet(restored[name])

    storage.run_all([lambda name=name: copy(name) for name in paths])
    register_tables(spark, paths | {f"{name}_restored": path for name, path in restored.items()})
    signed = []
    for name in sorted(paths):
        tables = spark.table(name.lower()), spark.table(f"{name}_restored".lower())
        same_schema = F.lit(tables[0].schema == tables[1].schema).alias("same_schema")
        for table, is_copy in zip(tables, (False, True)):
            signed.append(storage.fingerprint(table).select(F.lit(name).alias("table_name"), same_schema, F.lit(is_copy).alias("is_copy"), "*"))
    original, copied = (F.first(F.when(F.col("is_copy") == c, F.struct("n_rows", "h1", "h2")), ignorenulls=True) for c in (False, True))
    return (
        reduce(DataFrame.unionByName, signed)
        .groupBy("table_name", "same_schema")
        .agg(original.alias("a"), copied.alias("b"))
        .select(
            "table_name",
            F.col("a.n_rows").alias("n_rows"),
            F.col("b.n_rows").alias("n_rows_restored"),
            (F.col("same_schema") & (F.col("a") == F.col("b"))).alias("same_content"),
        )
    )


def write_subject_records(triples: DataFrame, path: str) -> DataFrame:
    """Save subject records and read them back; unnesting them restores G."""
    subject_records(triples).write.mode("overwrite").parquet(path)
    return triples.sparkSession.read.parquet(path)


def write_triple_table(triples: DataFrame, path: str) -> DataFrame:
    """Store the bag of triples as one Parquet table and scan it back.

    Sorting each task's rows by predicate gives row groups narrow predicate
    ranges, so a later filter on one predicate skips most of the file.
    """
    triples.select("s", "p", "o").sortWithinPartitions("p", "s").write.mode("overwrite").parquet(path)
    return triples.sparkSession.read.parquet(path)


def export_binary_text(triples: DataFrame, layout: DataFrame, prefixed: DataFrame, path: str) -> DataFrame:
    """One tab-separated text folder per binary table of the layout, every row of T kept.

    Folders bear the predicates' prefixed names, as ``ub_name``. One partitioned
    write stores them all, and each is then renamed. Triples in the order of their
    predicates give few files. Returns table_name, s, o read back.
    """
    spark = triples.sparkSession
    binary = layout_predicates(layout).filter(F.col("kind") == "binary").select("p")
    names = prefixed.select("p", F.concat("prefix", F.lit("_"), "short_name").alias("table_name"))
    # One name for each table of the layout; the number stands for it in the folders that Spark names.
    listed = [(i, r["p"], r["table_name"]) for i, r in enumerate(binary.join(names, "p").orderBy("table_name", "p").collect())]
    first = {name: i for i, _, name in reversed(listed)}  # predicates of one name share a folder
    routes = spark.createDataFrame([(p, first[name]) for _, p, name in listed], "p string, folder int")
    routed = triples.join(F.broadcast(routes), "p").select("folder", F.concat_ws("\t", "s", "o").alias("value"))
    routed.write.mode("overwrite").partitionBy("folder").text(path)
    parts = [spark.createDataFrame([], "table_name string, value string")]
    for name, i in first.items():
        storage.rename(spark, f"{path}/folder={i}", f"{path}/{name}")
        parts.append(spark.read.text(f"{path}/{name}", lineSep="\n").select(F.lit(name).alias("table_name"), "value"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name",
        F.substring_index("value", "\t", 1).alias("s"),
        F.expr("substring(value, instr(value, '\t') + 1)").alias("o"),
    )
