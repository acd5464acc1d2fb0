"""Build binary and property tables from triples.

``T`` (bag) feeds only ``binary_table`` and ``route_triples``; every stored
table is built from ``G``, the distinct triples, so that all layouts answer
a pattern query with the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulae.functions.naming import SUBJECT_COLUMN


def binary_table(triples: DataFrame, predicate: str) -> DataFrame:
    """s, o of every triple with exactly that predicate, duplicates included."""
    return triples.filter(F.col("p") == predicate).select("s", "o")


def binary_table_single(graph: DataFrame, predicate: str) -> DataFrame:
    """s, o: one row per subject with the predicate, keeping its smallest object."""
    return graph.filter(F.col("p") == predicate).groupBy("s").agg(F.min("o").alias("o"))


def binary_table_array(graph: DataFrame, predicate: str, value_column: str = "o") -> DataFrame:
    """s, o: one row per subject with the sorted array of its distinct objects."""
    return (
        graph.filter(F.col("p") == predicate)
        .groupBy("s")
        .agg(F.array_sort(F.collect_set("o")).alias(value_column))
    )


def array_cell(match: Column, value: Column) -> Column:
    """Sorted distinct values where ``match`` holds; NULL, never empty, when none."""
    values = F.array_sort(F.collect_set(F.when(match, value)))
    return F.when(F.size(values) > 0, values)


def scalar_cell(match: Column, value: Column) -> Column:
    """The smallest value where ``match`` holds, NULL when none."""
    return F.min(F.when(match, value))


def property_table(
    graph: DataFrame,
    columns: Mapping[str, str],
    scalar: Sequence[str] = (),
    keys: Sequence[str] = (SUBJECT_COLUMN,),
) -> DataFrame:
    """Pivot: s plus one column per predicate, for subjects with at least one of them.

    ``columns`` maps each predicate to its column name; predicates listed in
    ``scalar`` hold their smallest object, the others a sorted array of
    distinct objects. One grouping by subject builds every column. ``keys`` may
    name further columns that are the same for all triples of a subject.
    """
    preds = list(columns)
    cells = [
        (scalar_cell if p in scalar else array_cell)(F.col("p") == p, F.col("o")).alias(columns[p]) for p in preds
    ]
    return graph.filter(F.col("p").isin(preds)).groupBy(*keys).agg(*cells).select(*keys, *columns.values())


def wide_property_cells(triples: DataFrame, column_names: DataFrame) -> DataFrame:
    """s, column_name, objects: the wide table, one row per non-NULL cell.

    ``triples`` may repeat rows; ``collect_set`` removes repeats while it
    aggregates, so no separate de-duplication pass is needed.
    """
    cells = triples.groupBy("s", "p").agg(F.array_sort(F.collect_set("o")).alias("objects"))
    return cells.join(column_names, "p").select("s", "column_name", "objects")


def vertical_partitions(graph: DataFrame, column_names: DataFrame) -> DataFrame:
    """table_name, s, o: every distinct triple in the binary table of its predicate."""
    return graph.join(column_names, "p").select(
        F.concat(F.lit("vp_"), "column_name").alias("table_name"), "s", "o"
    )


def layout_predicates(layout: DataFrame) -> DataFrame:
    """p, table_name, kind: the table of each predicate in a layout."""
    return layout.select("table_name", "kind", F.explode("props").alias("p"))


def route_triples(triples: DataFrame, layout: DataFrame) -> DataFrame:
    """table_name, kind, s, p, o: each triple sent to the one table holding its predicate.

    The layout has one row per predicate at most, so the join's small side
    is schema-sized and adaptive execution broadcasts it at run time.
    """
    return triples.join(layout_predicates(layout), "p").select("table_name", "kind", "s", "p", "o")


def subject_records(triples: DataFrame) -> DataFrame:
    """s, pairs: each subject's distinct (p, o) pairs, sorted by p then o.

    ``triples`` may repeat rows. A record is one row by definition, so a subject
    holding a large share of the graph makes one large row. Repeats are removed
    across all tasks first, and the objects of each predicate are sorted as plain
    texts, so that little more than the record itself is held where it is put together.
    """
    distinct = triples.select("s", "p", "o").distinct()
    cells = distinct.groupBy("s", "p").agg(F.sort_array(F.collect_list("o")).alias("objects"))
    by_predicate = cells.groupBy("s").agg(F.sort_array(F.collect_list(F.struct("p", "objects"))).alias("cells"))
    pairs = F.transform("cells", lambda c: F.transform(c["objects"], lambda o: F.struct(c["p"].alias("p"), o.alias("o"))))
    return by_predicate.select("s", F.flatten(pairs).alias("pairs"))


def unnest_records(records: DataFrame) -> DataFrame:
    """s, p, o from subject records."""
    return records.select("s", F.inline("pairs"))
