"""Profile which predicates occur together on a subject.

A subject's *property set* is the sorted array of its distinct predicates.
The *histogram* counts subjects per exact set; the *containment count* of an
observed set C counts subjects whose set includes C. Support is
``100 * contained(C) / total`` where the total is the sum of containment
counts over all observed sets. Dividing by that sum rather than by the
number of subjects is part of how the layout is defined: it fixes which
sets pass the support threshold and in what order they rank.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROPS_SCHEMA_TEXT = "props array<string>, exact_count bigint"


def props_text(col: str | Column = "props") -> Column:
    """A sorted predicate array as one space-joined string."""
    return F.array_join(F.col(col) if isinstance(col, str) else col, " ")


def predicate_usage(triples: DataFrame) -> DataFrame:
    """Triples per predicate, duplicates included: p, usage.

    ``triples`` is the bag T; partial aggregation keeps the shuffle to one
    row per predicate per task.
    """
    return triples.groupBy("p").agg(F.count(F.lit(1)).alias("usage"))


def subject_property_sets(triples: DataFrame) -> DataFrame:
    """s, props: the sorted distinct predicates of each subject.

    ``collect_set`` aggregates partially on the map side, so even a subject
    holding a large share of all triples ships only its few distinct
    predicates from each task.
    """
    return triples.groupBy("s").agg(F.array_sort(F.collect_set("p")).alias("props"))


def property_set_counts(property_sets: DataFrame) -> DataFrame:
    """props, exact_count: subjects having exactly each observed set."""
    return property_sets.groupBy("props").agg(F.count(F.lit(1)).alias("exact_count"))


def containment_counts(set_counts: DataFrame) -> DataFrame:
    """props, exact_count, contained_count for every observed set.

    A superset of C must contain every predicate of C, in particular the one
    that occurs in the fewest observed sets. Each set is therefore joined
    only with the observed sets holding that anchor predicate, and the
    subset test runs on those candidates. This replaces an all-pairs
    comparison of the histogram with an equi-join whose size follows the
    rarest predicate of each set.
    """
    members = set_counts.select("props", "exact_count", F.explode("props").alias("p"))
    sets_per_predicate = members.groupBy("p").agg(F.count(F.lit(1)).alias("n_sets"))
    anchors = (
        members.join(sets_per_predicate, "p")
        .groupBy("props")
        .agg(F.min(F.struct("n_sets", "p"))["p"].alias("anchor"))
    )
    candidates = members.select(
        F.col("p").alias("anchor"),
        F.col("props").alias("superset"),
        F.col("exact_count").alias("superset_count"),
    )
    contained = (
        anchors.join(candidates, "anchor")
        .filter(F.size(F.array_except("props", "superset")) == 0)
        .groupBy("props")
        .agg(F.sum("superset_count").alias("contained_count"))
    )
    return set_counts.join(contained, "props").select("props", "exact_count", "contained_count")


def support_total(containment: DataFrame) -> DataFrame:
    """One row, total: the sum of containment counts (0 for an empty graph)."""
    return containment.agg(F.coalesce(F.sum("contained_count"), F.lit(0)).cast("bigint").alias("total"))


def _total_scalar(containment: DataFrame) -> Column:
    return support_total(containment).scalar()


def with_support(containment: DataFrame) -> DataFrame:
    """Adds total and support = 100 * contained_count / total (a double)."""
    total = _total_scalar(containment)
    return containment.withColumn("total", total).withColumn(
        "support", F.try_divide(F.col("contained_count") * F.lit(100.0), F.col("total"))
    )


def exceeds_percentage(part: Column, whole: Column, pct: float | int | Fraction) -> Column:
    """Exact test of ``100 * part / whole > pct`` by cross-multiplying integers."""
    frac = Fraction(pct).limit_denominator(10**9) if isinstance(pct, float) else Fraction(pct)
    dec = "decimal(38,0)"
    lhs = part.cast(dec) * F.lit(100 * frac.denominator).cast(dec)
    rhs = whole.cast(dec) * F.lit(frac.numerator).cast(dec)
    return lhs > rhs


def cluster_support(containment: DataFrame) -> DataFrame:
    """props, contained_count, support for every observed set, singletons included."""
    return with_support(containment).select("props", "contained_count", "support")


def frequent_clusters(containment: DataFrame, min_support: float = 1) -> DataFrame:
    """Sets with support strictly above ``min_support`` percent and two or more predicates."""
    supported = with_support(containment)
    return supported.filter(
        (F.size("props") > 1) & exceeds_percentage(F.col("contained_count"), F.col("total"), min_support)
    ).select("props", "contained_count", "support")


def ranked_clusters(containment: DataFrame, min_support: float = 1) -> DataFrame:
    """rank, props, contained_count, support: clusters by descending support.

    Ties are broken by the space-joined set. Supports sum to 100, so fewer
    than ``100 / min_support`` clusters exist however large the graph; that
    bound is what makes the single global ordering safe, and is why
    ``min_support`` must be positive.
    """
    if not min_support > 0:
        raise ValueError("min_support must be positive")
    order = Window.orderBy(F.desc("contained_count"), props_text("props"))
    return (
        frequent_clusters(containment, min_support)
        .withColumn("rank", F.row_number().over(order))
        .select("rank", "props", "contained_count", "support")
    )


def predicate_stats(triples: DataFrame) -> DataFrame:
    """p, n_triples, n_subjects, max_values, multi_valued over distinct triples.

    ``triples`` may repeat rows.
    """
    return graph_stats(triples.select("s", "p", "o").distinct())


def graph_stats(graph: DataFrame) -> DataFrame:
    """``predicate_stats`` of triples that are distinct already."""
    per_subject = graph.groupBy("p", "s").agg(F.count("o").alias("n_values"))
    return per_subject.groupBy("p").agg(
        F.sum("n_values").cast("bigint").alias("n_triples"),
        F.count(F.lit(1)).alias("n_subjects"),
        F.max("n_values").cast("bigint").alias("max_values"),
        (F.max("n_values") > 1).alias("multi_valued"),
    )
