"""What layouts cost: the scans and joins of stored queries, and the NULL cells of property tables.

A layout enters as rows of ``placed``: layout, p and table_name, one for each predicate
that one of its property tables holds. To count NULL cells, ``width`` gives the table's
number of predicates. Other predicates have tables of their own, or share the triple table.
All inputs grow with the schema and the stored queries, not with the triples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def query_join_counts(queries: DataFrame, placed: DataFrame, layouts: Sequence[str]) -> DataFrame:
    """query_name, layout, n_scans, n_joins: what each stored query reads on each layout.

    Patterns with the same subject term share one scan of a property table. Every
    other pattern is a scan, also one whose predicate is a variable or unknown.
    """
    per_layout = queries.select("query_name", "patterns", F.explode(F.array(*[F.lit(name) for name in layouts])).alias("layout"))
    patterns = per_layout.select("query_name", "layout", F.posexplode_outer("patterns").alias("i", "pattern")).withColumn("p", F.col("pattern.p"))
    shared = F.col("table_name").isNotNull()
    scan = F.struct("table_name", F.when(shared, F.col("pattern.s")).alias("s"), F.when(~shared, F.col("i")).alias("i"))
    scans = F.count_distinct(F.when(F.col("i").isNotNull(), scan)).cast("int")
    counted = patterns.join(placed, ["layout", "p"], "left").groupBy("query_name", "layout").agg(scans.alias("n_scans"))
    return counted.withColumn("n_joins", F.col("n_scans") - 1)


def null_cells(set_counts: DataFrame, placed: DataFrame) -> DataFrame:
    """layout, n_null_cells: NULLs that the property tables of each layout would store, counted exactly.

    Subjects with equal predicate sets leave equal cells empty, so the histogram of
    sets (props, exact_count) is enough.
    """
    used = set_counts.select("props", "exact_count", F.explode("props").alias("p")).join(placed, "p")
    rows = used.groupBy("layout", "table_name", "width", "props", "exact_count").agg(F.count(F.lit(1)).alias("n_filled"))
    return rows.groupBy("layout").agg(F.sum(F.col("exact_count") * (F.col("width") - F.col("n_filled"))).alias("n_null_cells"))


def mark_dominated(settings: DataFrame) -> DataFrame:
    """``settings`` with dominated: another row has no more NULL cells and no more joins, and fewer of one.

    One row for each setting tried, so a window over all of them is small.
    """
    by_nulls = Window.orderBy("n_null_cells")
    fewest = lambda last: F.min("n_joins").over(by_nulls.rangeBetween(Window.unboundedPreceding, last))
    dominated = (fewest(-1) <= F.col("n_joins")) | (fewest(0) < F.col("n_joins"))
    return settings.withColumn("dominated", F.coalesce(dominated, F.lit(False)))
