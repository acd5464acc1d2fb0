"""Time stored queries on written layouts, to see which layout answers which query fastest."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabulae.plans.graph_profile import GraphProfile
from tabulae.plans.jobs import StoredQuery, WrittenLayout, answer, collect_queries, designed_specs, write_baseline_layouts, write_layout_tables


def _timed_run(spark: SparkSession, layout: WrittenLayout, query: StoredQuery) -> tuple[float, int]:
    """Seconds until every result row was produced, and their number, counted on the way."""
    seen = Observation()
    start = time.perf_counter()
    # Counting alone would let Spark skip the result's columns, so all rows go to a sink that drops them.
    answer(layout.store(spark), query).observe(seen, F.count(F.lit(1)).alias("n_rows")).write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start, seen.get.get("n_rows", 0)


def layout_query_seconds(g: GraphProfile, bgp_queries: DataFrame, root: str, runs: int = 2) -> DataFrame:
    """query_name, layout, n_rows, seconds of every stored query on each of the four layouts.

    All layouts are written first. Each query then runs ``runs`` times on each, always
    from the stored tables, and its fastest run counts: the first one also pays for
    compiling the plan, which would favour layouts that come later.
    """
    written = write_baseline_layouts(g, root)
    written["DESIGNED"] = write_layout_tables(g, designed_specs(g), f"{root}/DESIGNED", "DESIGNED")
    rows = []
    for query in collect_queries(bgp_queries):
        for name, layout in written.items():
            seconds, n_rows = min(_timed_run(g.spark, layout, query) for _ in range(runs))
            rows.append((query.name, name, n_rows, seconds))
    return g.spark.createDataFrame(rows, "query_name string, layout string, n_rows bigint, seconds double")
