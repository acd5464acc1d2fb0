"""Keep the history of a graph across corrected deliveries, to query it as it stood at any moment.

A file's copy is current from its delivery until the next one. The history has a row
for each file, triple and unbroken time in which the file's current copies hold it.
Files are dealt to buckets by a hash; a run writes only the buckets of files that it
brings copies of, beside the old ones, and becomes visible with its last write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulae.plans.layout_refresh import LayoutState
from tabulae.sources import storage
from tabulae.sources.ntriples import parsed_lines

BUCKETS = 256

TRIPLE = ["file", "s", "p", "o"]
HISTORY = "file string, s string, p string, o string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def _current_times(copies: DataFrame) -> DataFrame:
    """file, delivery_id, copy_no, valid_from, valid_to of copies that are ever current, numbered from 1 in each file.

    A copy replaced at the moment it arrived is left out. A file has few copies, so the windows are small.
    """
    order = Window.partitionBy("file").orderBy("delivered_at", "delivery_id")
    times = copies.select("file", "delivery_id", F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(order).alias("valid_to"))
    current = times.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    return current.withColumn("copy_no", F.row_number().over(Window.partitionBy("file").orderBy("valid_from")))


def _unbroken(held: DataFrame) -> DataFrame:
    """One row for each run of successive copies of a file that hold a triple; ``held`` may repeat rows.

    A single shuffle by file and subject serves every step. It keeps a subject's triples
    together, and such rows compress several times better than scattered ones.
    """
    held = held.repartition("file", "s").distinct()
    order = Window.partitionBy(*TRIPLE).orderBy("copy_no")
    # Successive copies of a run have equal differences between their number and their place in the window.
    runs = held.withColumn("run", F.col("copy_no") - F.row_number().over(order))
    ended = F.max_by("valid_to", "copy_no").alias("valid_to")
    return runs.groupBy(*TRIPLE, "run").agg(F.min("valid_from").alias("valid_from"), ended).drop("run")


def record_deliveries(lines: DataFrame, deliveries: DataFrame, root: str, buckets: int = BUCKETS) -> LayoutState:
    """Add deliveries to the history under ``root``; those that it has already change nothing.

    ``lines`` holds at least the lines of these deliveries; lines of others are left
    out. The copies of a file must come in the order of delivered_at, then delivery_id,
    but may be spread over runs in any way; one that comes too late is an error.
    ``buckets`` holds for a new history.
    """
    spark = lines.sparkSession
    state = LayoutState(spark, root)
    known = state.copies()
    stage = f"{root}/_stage/{state.version + 1}"
    listed = deliveries.select("file", "delivery_id", F.col("delivered_at").cast("timestamp_ntz").alias("delivered_at")).distinct()
    new = storage.stage(listed.join(known, ["file", "delivery_id"], "left_anti"), f"{stage}/new")
    if new.isEmpty():
        return state
    place = F.struct("delivered_at", "delivery_id")
    last = known.groupBy("file").agg(F.max(place).alias("last"))
    late = new.join(last, "file").filter(place < F.col("last")).select("delivery_id").first()
    if late:
        raise ValueError(f"delivery {late[0]} is older than a copy of its file that the history has")

    n_buckets = len(state.buckets) or buckets
    bucket = F.pmod(F.xxhash64("file"), F.lit(n_buckets)).cast("int").alias("bucket")
    touched = {r["bucket"] for r in new.select(bucket).distinct().collect()}
    stored = state.read("history", HISTORY, touched).drop("version", "bucket")
    # Go back to just before each file's first new copy: it may replace one that arrived at the same moment.
    since = stored.join(new.groupBy("file").agg(F.min("delivered_at").alias("since")), "file", "left")
    over = F.col("since").isNull() | F.coalesce(F.col("valid_to") < F.col("since"), F.lit(False))
    finished = since.filter(over).drop("since")
    before = since.filter(~over & (F.col("valid_from") < F.col("since"))).select(
        *TRIPLE, "valid_from", F.col("since").alias("valid_to"), F.lit(0).alias("copy_no")
    )
    times = _current_times(new)
    arrived = parsed_lines(lines.join(times.select("delivery_id"), "delivery_id", "left_semi")).select("delivery_id", "s", "p", "o")
    held = arrived.join(F.broadcast(times), "delivery_id").select(*TRIPLE, "valid_from", "valid_to", "copy_no")
    rows = finished.unionByName(_unbroken(held.unionByName(before))).withColumn("bucket", bucket)

    state.version += 1
    # Adaptive execution splits the bucket of a very large file over several tasks.
    state.write(rows.hint("rebalance", "bucket"), "history")
    state.buckets = {b: state.version if b in touched else state.buckets.get(b, 0) for b in range(n_buckets)}
    state.commit(known.unionByName(new))
    return state


def history(spark: SparkSession, root: str) -> DataFrame:
    """file, s, p, o, valid_from, valid_to; the last is NULL while the file's latest copy holds the triple."""
    return LayoutState(spark, root).read("history", HISTORY).drop("version", "bucket")


def graph_at(spark: SparkSession, root: str, moment: str) -> DataFrame:
    """s, p, o: the distinct triples that were current at a moment, given as 'YYYY-MM-DD hh:mm:ss'."""
    at = F.lit(moment).cast("timestamp_ntz")
    rows = history(spark, root).filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return rows.select("s", "p", "o").distinct()
