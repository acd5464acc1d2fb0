"""Weigh layouts designed under several thresholds before any table is loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.operators import design
from tabulae.operators.layout_costs import mark_dominated, null_cells, query_join_counts
from tabulae.operators.profile import props_text
from tabulae.plans.graph_profile import GraphProfile
from tabulae.plans.layouts import WIDE_TABLE
from tabulae.sources import storage

MIN_SUPPORTS = (1, 2, 5, 10)
MAX_NULL_PCTS = (None, 5, 10, 20, 30)


def layout_join_counts(g: GraphProfile, queries: DataFrame) -> DataFrame:
    """query_name, layout, n_scans, n_joins on one triple table, a table for each predicate, one wide table, and the designed tables."""
    wide = g.predicates.select(F.lit("WPT").alias("layout"), "p", F.lit(WIDE_TABLE).alias("table_name"))
    nary = g.layout.filter(F.col("kind") == "nary").select(F.lit("DESIGNED").alias("layout"), F.explode("props").alias("p"), "table_name")
    return query_join_counts(queries, wide.unionByName(nary), ["TT", "VP", "WPT", "DESIGNED"])


def tune_layout(
    g: GraphProfile,
    queries: DataFrame,
    root: str,
    min_supports: Sequence[int] = MIN_SUPPORTS,
    max_null_pcts: Sequence[int | None] = MAX_NULL_PCTS,
) -> DataFrame:
    """A row for each pair of thresholds: tables, exact NULL cells, joins of the stored queries, and whether another pair beats it.

    The triples are read for one profile. Every design and every count works on
    that profile's predicate usage and histogram of predicate sets.
    """
    usage, set_counts = g.usage, g.set_counts
    profiles = [GraphProfile(usage=usage, set_counts=set_counts, min_support=support) for support in min_supports]
    settings = [(str(i), profile, bound) for i, (profile, bound) in enumerate((p, b) for p in profiles for b in max_null_pcts)]

    def store(name: str, profile: GraphProfile, bound: int | None) -> None:
        candidates = design.candidate_tables(profile.predicates, profile.usage, profile.clusters, bound)
        design.distinct_tables(candidates).select("props").coalesce(1).write.mode("overwrite").parquet(f"{root}/layouts/layout={name}")

    storage.run_all([lambda p=p: p.clusters for p in profiles])
    storage.run_all([lambda s=s: store(*s) for s in settings])
    tables = g.spark.read.schema("props array<string>, layout string").parquet(f"{root}/layouts")
    nary = tables.filter(F.size("props") > 1)
    placed = nary.select("layout", F.explode("props").alias("p"), props_text().alias("table_name"), F.size("props").alias("width"))

    tried = g.spark.createDataFrame([(name, p.min_support, bound) for name, p, bound in settings], "layout string, min_support int, max_null_pct int")
    sizes = tables.groupBy("layout").agg(F.count(F.lit(1)).alias("n_tables"), F.count_if(F.size("props") > 1).alias("n_property_tables"))
    joins = query_join_counts(queries, placed, [name for name, _, _ in settings]).groupBy("layout").agg(F.sum("n_joins").alias("n_joins"))
    costs = tried.join(sizes, "layout", "left").join(null_cells(set_counts, placed), "layout", "left").join(joins, "layout", "left")
    counted = costs.na.fill(0, ["n_tables", "n_property_tables", "n_null_cells", "n_joins"]).drop("layout")
    return mark_dominated(counted)
