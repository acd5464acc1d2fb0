"""Merge files into one graph, and write graphs as N-Triples text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.functions.terms import is_blank_node
from tabulae.sources.ntriples import graph, parsed_lines


def _own_label(term: Column) -> Column:
    """A blank node's label with its delivery, ``_:d12_b1`` for ``_:b1`` of delivery 12; other terms as they are."""
    renamed = F.concat(F.lit("_:d"), F.col("delivery_id").cast("string"), F.lit("_"), F.substring(term, 3, 2147483647))
    return F.when(is_blank_node(term), renamed).otherwise(term)


def merged_graph(parsed: DataFrame) -> DataFrame:
    """s, p, o: the distinct triples of several files, in which a blank node belongs to its own file.

    ``parsed`` has delivery_id, s, p, o, with one delivery for each file.
    """
    return parsed.select(_own_label(F.col("s")).alias("s"), "p", _own_label(F.col("o")).alias("o")).distinct()


def write_ntriples(triples: DataFrame, path: str) -> None:
    """One line ``s p o .`` for each triple, in files compressed with gzip."""
    triples.select(F.concat_ws(" ", "s", "p", "o", F.lit("."))).write.mode("overwrite").text(path, compression="gzip", lineSep="\n")


def read_ntriples(spark: SparkSession, path: str, distinct: bool = False) -> DataFrame:
    """s, p, o: the distinct triples of N-Triples text; lines that don't parse are left out.

    ``distinct`` says that no two lines state the same triple, as in text written from a
    merged graph, so that no shuffle is needed to remove repeats.
    """
    lines = spark.read.text(path, lineSep="\n")
    keyed = lines.select(F.lit(0).cast("bigint").alias("delivery_id"), F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    return parsed_lines(keyed).select("s", "p", "o") if distinct else graph(keyed)
