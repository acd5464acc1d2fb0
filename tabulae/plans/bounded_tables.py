"""Load a skewed graph into tables with few NULLs and no oversized property rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulae.operators import design
from tabulae.operators.row_bounds import oversized_predicates
from tabulae.plans.graph_profile import GraphProfile
from tabulae.plans.layouts import build_table, designed_spec
from tabulae.sources import databases, storage

MAX_ROW_BYTES = 4096


def split_layout(g: GraphProfile, oversized: DataFrame) -> DataFrame:
    """The layout of ``g`` with a binary table for each predicate ``p`` of ``oversized``.

    The other tables keep their order and are numbered anew; one left with a single
    predicate becomes binary. Predicates taken out come last, by their text.
    """
    members = g.layout.select("position", "origin", F.explode("props").alias("p"))
    row = lambda group, rank, text, origin, props: [
        F.lit(group).alias("group"), rank.alias("sort_rank"), text.alias("sort_text"), origin.alias("origin"), props.alias("props")
    ]
    kept = members.join(oversized, "p", "left_anti").groupBy("position", "origin").agg(F.array_sort(F.collect_list("p")).alias("props"))
    tables = kept.select(*row(1, F.col("position"), F.lit(""), F.col("origin"), F.col("props"))).unionByName(
        oversized.select(*row(2, F.lit(0), F.col("p"), F.lit("oversized"), F.array("p")))
    )
    return design.name_tables(tables, g.column_names)


def _value_bytes(column: str, is_array: bool) -> Column:
    """UTF-8 bytes of the objects in one cell."""
    cell = F.col(f"`{column}`")
    size = F.aggregate(cell, F.lit(0).cast("bigint"), lambda total, o: total + F.octet_length(o)) if is_array else F.octet_length(cell)
    return F.coalesce(size, F.lit(0)).cast("bigint")


def load_bounded_tables(g: GraphProfile, root: str, database: str = "bounded", max_row_bytes: int = MAX_ROW_BYTES) -> DataFrame:
    """Store the tables as a database under ``root``; table_name, kind, props, n_rows, n_null_cells, max_row_bytes of each.

    A predicate that puts any row of a property table over ``max_row_bytes`` gets a
    binary table. Every predicate is in one table, so unpivoting them all restores
    the distinct triples. Loading again replaces the database as a whole.
    """
    spark = g.spark
    graph = storage.stage(g.graph.sortWithinPartitions("p"), f"{root}/_stage/graph")  # tables read only their predicates' row groups
    found = oversized_predicates(graph, g.layout, max_row_bytes).select("p")
    layout = storage.stage(split_layout(g, storage.stage(found, f"{root}/_stage/oversized")), f"{root}/_stage/layout")
    specs = designed_spec(layout, g.column_names, g.stats)
    tables = {spec.name: build_table(graph.filter(F.col("p").isin([c.predicate for c in spec.columns])), graph, spec) for spec in specs}
    described = {spec.name: [("s", None), *((c.column, c.predicate) for c in spec.columns)] for spec in specs}
    databases.publish(tables, described, root, database)

    stored, _ = databases.load(spark, root, database)
    reports = [spark.createDataFrame([], "table_name string, kind string, props string, n_rows bigint, n_null_cells bigint, max_row_bytes bigint")]
    for spec in specs:
        cells = [F.col(f"`{c.column}`").isNull().cast("bigint") for c in spec.columns]
        sizes = [_value_bytes(c.column, c.is_array) for c in spec.columns]
        about = [F.lit(v).alias(n) for n, v in (("table_name", spec.name), ("kind", spec.kind), ("props", " ".join(sorted(c.predicate for c in spec.columns))))]
        row = stored[spec.name.lower()].select(reduce(Column.__add__, cells).alias("nulls"), reduce(Column.__add__, sizes).alias("bytes"))
        reports.append(row.agg(*about, F.count(F.lit(1)).alias("n_rows"), F.sum("nulls").alias("n_null_cells"), F.max("bytes").alias("max_row_bytes")))
    return reduce(DataFrame.unionByName, reports)
