"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.llm.staging import staged


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _lower_neighbours_to_smallest(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours link to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).filter("hi <> lo")
    return moved.unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct()


def _higher_neighbours_to_smallest(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours link to the smallest node around it, itself included."""
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (
        both.join(smallest, "u")
        .filter("v > u")
        .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo"))
        .distinct()
    )


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every linked node that is not its component's smallest.

    Links are rewired in turn around larger and smaller neighbours until each
    component is a star around its smallest node, which takes a number of
    passes logarithmic in the component's size. Every pass is a few grouped
    joins on the links and is stored, so no component is ever in one task.
    """
    hi, lo = F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    now = staged(links.select(hi, lo).filter("hi <> lo").distinct(), "links")
    before = _signature(now)
    while before[0]:
        now = staged(_lower_neighbours_to_smallest(_higher_neighbours_to_smallest(now)), "links")
        after = _signature(now)
        if after == before:
            break
        before = after
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
