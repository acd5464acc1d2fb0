"""Keep rows of bounded size where one subject holds a large share of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulae.operators.tables import layout_predicates

MAX_PAIRS = 1000


def subject_record_chunks(graph: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """s, chunk, pairs: each subject's (p, o) pairs in rows of at most ``max_pairs``, each sorted.

    ``graph`` holds distinct triples and is read twice. A subject with more pairs
    is dealt by a hash to as many rows as fill them by half: the chance that one
    overflows is below 1e-80, and no task ever holds or sorts the whole subject.
    """
    pairs = F.count(F.lit(1))
    large = graph.groupBy("s").agg(pairs.alias("n")).filter(F.col("n") > max_pairs)
    chunks = F.ceil(2 * F.col("n") / max_pairs)
    # Few subjects are large, so adaptive execution broadcasts them or splits the hot ones.
    dealt = graph.join(large, "s", "left").withColumn("chunk", F.coalesce(F.pmod(F.xxhash64("p", "o"), chunks), F.lit(0)))
    return dealt.groupBy("s", "chunk").agg(F.array_sort(F.collect_list(F.struct("p", "o"))).alias("pairs"))


def oversized_predicates(graph: DataFrame, layout: DataFrame, max_row_bytes: int = 4096) -> DataFrame:
    """table_name, p, n_subjects, max_cell_bytes: predicates that put rows of property tables over a size bound.

    A cell's size is the UTF-8 length of its distinct objects, and a row's size the
    sum of its cells. Rows over the bound lose their largest cells until they fit,
    equal ones in order of the predicate's text. ``n_subjects`` counts the rows that
    lose the predicate, ``max_cell_bytes`` is its largest cell in any row. Only cell
    sizes are sorted, never the objects.
    """
    tables = layout_predicates(layout).filter(F.col("kind") == "nary").select("p", "table_name")
    cells = graph.groupBy("s", "p").agg(F.sum(F.octet_length("o")).alias("bytes")).join(tables, "p")
    row = Window.partitionBy("table_name", "s").orderBy(F.desc("bytes"), "p")
    # What is left of the row when this cell's turn comes: the cell itself and all smaller ones.
    left = F.sum("bytes").over(row.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        cells.withColumn("taken_out", left > max_row_bytes)
        .groupBy("table_name", "p")
        .agg(F.count_if("taken_out").alias("n_subjects"), F.max("bytes").alias("max_cell_bytes"))
        .filter(F.col("n_subjects") > 0)
    )
