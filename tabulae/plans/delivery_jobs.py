"""Jobs over delivered files: ingest with a manifest, current copies, incremental profiles.

Each job keeps its state in a folder it owns. A write becomes visible only
once a small commit table naming it is written, so a job stopped half-way
leaves nothing that a restart would count twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.functions.terms import MALFORMED, SKIPPED, TRIPLE
from tabulae.plans.graph_profile import GraphProfile
from tabulae.sources import storage
from tabulae.sources.deliveries import current_copies
from tabulae.sources.ntriples import LINE_KEY, classify_lines, parsed_lines


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if storage.path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


# Ingest --------------------------------------------------------------------
MANIFEST_SCHEMA = (
    "delivery_id bigint, lines_received bigint, n_triples bigint, n_skipped bigint, n_malformed bigint, batch string"
)
QUARANTINE_SCHEMA = "delivery_id bigint, line_no bigint, line string, reason string"


def ingest_deliveries(lines: DataFrame, deliveries: DataFrame, root: str) -> DataFrame:
    """Store parsed triples of deliveries not yet committed; report every delivery.

    ``root/triples`` and ``root/quarantine`` receive one folder per run;
    ``root/manifest`` commits a run by listing its deliveries with their
    line counts. Lines of deliveries missing from the manifest table are
    quarantined and not reported. Returns delivery_id, file,
    lines_received, declared_lines, n_triples, n_skipped, n_malformed,
    status for every delivery.
    """
    spark = lines.sparkSession
    manifest = _read_or_empty(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    committed = manifest.select("delivery_id")
    # The letter keeps an all-digit id from being read back as a number.
    batch = f"b{uuid.uuid4().hex[:12]}"
    fresh = lines.join(committed, "delivery_id", "left_anti")
    staged = storage.stage(
        classify_lines(fresh).dropDuplicates(LINE_KEY), f"{root}/_stage/{batch}"
    )
    known = deliveries.select("delivery_id")
    ours = staged.join(known, "delivery_id", "left_semi")
    unknown = staged.join(known, "delivery_id", "left_anti")
    ours.filter(F.col("status") == TRIPLE).select("delivery_id", "line_no", "s", "p", "o").write.mode(
        "overwrite"
    ).parquet(f"{root}/triples/batch={batch}")
    quarantine = ours.filter(F.col("status") == MALFORMED).select(
        "delivery_id", "line_no", "line", F.lit("malformed").alias("reason")
    ).unionByName(unknown.select("delivery_id", "line_no", "line", F.lit("unknown_delivery").alias("reason")))
    # Lines of unknown deliveries come back with every run; those already held stay as they are.
    held = _read_or_empty(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).select(*LINE_KEY)
    quarantine.join(held, LINE_KEY, "left_anti").write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch}")
    counts = ours.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("lines_received"),
        F.count_if(F.col("status") == TRIPLE).alias("n_triples"),
        F.count_if(F.col("status") == SKIPPED).alias("n_skipped"),
        F.count_if(F.col("status") == MALFORMED).alias("n_malformed"),
    )
    # The manifest write is the commit point of this run.
    counts.withColumn("batch", F.lit(batch)).write.mode("overwrite").parquet(f"{root}/manifest/batch={batch}")
    return delivery_report(spark, deliveries, root)


def committed_triples(spark: SparkSession, root: str) -> DataFrame:
    """delivery_id, line_no, s, p, o of committed runs only."""
    manifest = spark.read.parquet(f"{root}/manifest").select("batch").distinct()
    return spark.read.parquet(f"{root}/triples").join(manifest, "batch", "left_semi").drop("batch")


def delivery_report(spark: SparkSession, deliveries: DataFrame, root: str) -> DataFrame:
    manifest = spark.read.parquet(f"{root}/manifest").drop("batch")
    joined = deliveries.select("delivery_id", "file", "declared_lines").join(manifest, "delivery_id", "left")
    received = F.coalesce("lines_received", F.lit(0)).cast("bigint")
    status = (
        F.when(received == 0, "missing")
        .when(F.col("declared_lines").isNull(), "count_unknown")
        .when(received < F.col("declared_lines"), "short")
        .when(received > F.col("declared_lines"), "long")
        .otherwise("ok")
    )
    return joined.select(
        "delivery_id",
        "file",
        received.alias("lines_received"),
        "declared_lines",
        F.coalesce("n_triples", F.lit(0)).cast("bigint").alias("n_triples"),
        F.coalesce("n_skipped", F.lit(0)).cast("bigint").alias("n_skipped"),
        F.coalesce("n_malformed", F.lit(0)).cast("bigint").alias("n_malformed"),
        status.alias("status"),
    )


# Current copies ------------------------------------------------------------
COPIES_SCHEMA = "file string, delivery_id bigint, delivered_at timestamp_ntz"
STORED_TRIPLES_SCHEMA = "file string, delivery_id bigint, line_no bigint, s string, p string, o string"


def _latest_version(spark: SparkSession, root: str) -> int:
    """Highest committed version; a version commits when its copies table is written."""
    k = 0
    while storage.path_exists(spark, f"{root}/v{k + 1}/copies/_SUCCESS"):
        k += 1
    return k


def merge_deliveries(lines: DataFrame, deliveries: DataFrame, root: str) -> int:
    """Merge deliveries into the stored current-triples table keyed by file.

    A file's current copy is its latest delivery (delivered_at, then larger
    delivery_id); a newer copy replaces every stored triple of the older
    one. The merge keeps the newest copy per file whatever the order of
    calls, and applying a delivery again changes nothing. Each merge writes
    a new version and commits it by writing its copies table last.
    """
    spark = lines.sparkSession
    k = _latest_version(spark, root)
    old_copies = _read_or_empty(spark, f"{root}/v{k}/copies", COPIES_SCHEMA) if k else spark.createDataFrame([], COPIES_SCHEMA)
    old_triples = (
        spark.read.parquet(f"{root}/v{k}/triples") if k else spark.createDataFrame([], STORED_TRIPLES_SCHEMA)
    )
    incoming = deliveries.select("file", "delivery_id", "delivered_at")
    candidates = old_copies.unionByName(incoming).distinct()
    current = current_copies(candidates)
    keep_old = old_triples.join(current, ["file", "delivery_id"], "left_semi").join(
        incoming.select("delivery_id"), "delivery_id", "left_anti"
    )
    parsed = parsed_lines(lines).dropDuplicates(LINE_KEY)
    new_rows = (
        parsed.join(incoming.select("delivery_id", "file"), "delivery_id")
        .join(current, ["file", "delivery_id"], "left_semi")
        .select("file", "delivery_id", "line_no", "s", "p", "o")
    )
    target = f"{root}/v{k + 1}"
    keep_old.select("file", "delivery_id", "line_no", "s", "p", "o").unionByName(new_rows).write.mode(
        "overwrite"
    ).parquet(f"{target}/triples")
    candidates.join(current, ["file", "delivery_id"], "left_semi").write.mode("overwrite").parquet(
        f"{target}/copies"
    )
    return k + 1


def current_triples(spark: SparkSession, root: str) -> DataFrame:
    """file, delivery_id, line_no, s, p, o of the latest committed version."""
    k = _latest_version(spark, root)
    if not k:
        return spark.createDataFrame([], STORED_TRIPLES_SCHEMA)
    return spark.read.parquet(f"{root}/v{k}/triples")


def current_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """file, delivery_id, n_triples, n_distinct_triples per file's current copy."""
    k = _latest_version(spark, root)
    copies = spark.read.parquet(f"{root}/v{k}/copies").select("file", "delivery_id")
    stored = current_triples(spark, root)
    per_triple = stored.groupBy("file", "s", "p", "o").agg(F.count(F.lit(1)).alias("n"))
    counts = per_triple.groupBy("file").agg(
        F.sum("n").cast("bigint").alias("n_triples"), F.count(F.lit(1)).alias("n_distinct_triples")
    )
    return copies.join(counts, "file", "left").select(
        "file",
        "delivery_id",
        F.coalesce("n_triples", F.lit(0)).cast("bigint").alias("n_triples"),
        F.coalesce("n_distinct_triples", F.lit(0)).cast("bigint").alias("n_distinct_triples"),
    )


# Incremental profile -------------------------------------------------------
PROFILE_STATE = ("deliveries", "usage", "property_sets", "set_counts", "ranked_clusters", "layout")


def refresh_profile(parsed: DataFrame, root: str, min_support: float = 1, max_null_pct: float | None = None) -> int:
    """Fold newly arrived parsed lines into a stored profile and redesign the layout.

    ``parsed`` has delivery_id, line_no, s, p, o. Lines of deliveries the
    stored profile already holds are skipped, so only new deliveries are
    read. Usage adds up; a subject's predicate set is the union over all
    deliveries seen, so a subject spread over deliveries stays one subject.
    Set counts, clusters and layout are recomputed from the merged sets,
    which are far smaller than the lines. Each refresh writes a new version.
    """
    spark = parsed.sparkSession
    k = _latest_version_of(spark, root)
    if k:
        seen = spark.read.parquet(f"{root}/v{k}/deliveries")
        old_usage = spark.read.parquet(f"{root}/v{k}/usage")
        old_sets = spark.read.parquet(f"{root}/v{k}/property_sets")
    else:
        seen = spark.createDataFrame([], "delivery_id bigint")
        old_usage = spark.createDataFrame([], "p string, usage bigint")
        old_sets = spark.createDataFrame([], "s string, props array<string>")
    fresh = parsed.join(seen, "delivery_id", "left_anti")
    delta = GraphProfile(parsed=fresh)
    usage = (
        old_usage.unionByName(delta.usage)
        .groupBy("p")
        .agg(F.sum("usage").cast("bigint").alias("usage"))
    )
    sets = (
        old_sets.unionByName(delta.property_sets)
        .groupBy("s")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("props")))).alias("props"))
    )
    target = f"{root}/v{k + 1}"
    usage.write.mode("overwrite").parquet(f"{target}/usage")
    sets.write.mode("overwrite").parquet(f"{target}/property_sets")
    g = GraphProfile(
        usage=spark.read.parquet(f"{target}/usage"),
        property_sets=spark.read.parquet(f"{target}/property_sets"),
        min_support=min_support,
        max_null_pct=max_null_pct,
    )
    g.containment.write.mode("overwrite").parquet(f"{target}/set_counts")
    g.clusters.write.mode("overwrite").parquet(f"{target}/ranked_clusters")
    g.layout.write.mode("overwrite").parquet(f"{target}/layout")
    # Recording the deliveries commits the version.
    seen.unionByName(fresh.select("delivery_id").distinct()).distinct().write.mode("overwrite").parquet(
        f"{target}/deliveries"
    )
    return k + 1


def _latest_version_of(spark: SparkSession, root: str) -> int:
    k = 0
    while storage.path_exists(spark, f"{root}/v{k + 1}/deliveries/_SUCCESS"):
        k += 1
    return k


def stored_profile(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    k = _latest_version_of(spark, root)
    return {name: spark.read.parquet(f"{root}/v{k}/{name}") for name in PROFILE_STATE}


def arrival_increments(lines: DataFrame, n_increments: int = 3) -> list[DataFrame]:
    """Lines split into successive sets of whole deliveries, in delivery order.

    Cut points come from approximate quantiles of the delivery ids, a few
    numbers; every line falls in exactly one increment.
    """
    probs = [i / n_increments for i in range(1, n_increments)]
    cuts = lines.select("delivery_id").distinct().approxQuantile("delivery_id", probs, 0.001) if probs else []
    bounds = [None, *sorted(set(cuts)), None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("delivery_id") > lo)
        if hi is not None:
            cond = cond & (F.col("delivery_id") <= hi)
        parts.append(lines.filter(cond))
    return parts
