"""Column names and prefixed names for the predicates of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulae.functions.naming import SUBJECT_COLUMN, column_base, first_namespace, hash_suffix, short_name
from tabulae.functions.terms import strip_angle_brackets


def predicate_column_names(predicates: DataFrame) -> DataFrame:
    """p, column_name: a safe name per distinct predicate, unique ignoring case.

    A name keeps the sanitised IRI unless it collides with another
    predicate's once lower-cased, or is the subject column; then it gets
    the predicate's MD5 suffix.
    """
    base = predicates.select("p").distinct().withColumn("base", column_base(F.col("p")))
    same_lower = Window.partitionBy(F.lower("base"))
    collides = (F.count(F.lit(1)).over(same_lower) > 1) | (F.lower("base") == SUBJECT_COLUMN)
    return base.select(
        "p",
        F.when(collides, F.concat("base", hash_suffix(F.col("p")))).otherwise(F.col("base")).alias("column_name"),
    )


def column_name_collisions(predicates: DataFrame) -> DataFrame:
    """lower_name, n_predicates, predicates: groups whose lower-cased names clash."""
    base = predicates.select("p").distinct().withColumn("lower_name", F.lower(column_base(F.col("p"))))
    return (
        base.groupBy("lower_name")
        .agg(F.count(F.lit(1)).alias("n_predicates"), F.array_sort(F.collect_list("p")).alias("predicates"))
        .filter((F.col("n_predicates") > 1) | (F.col("lower_name") == SUBJECT_COLUMN))
    )


def _first_namespaces(predicates: DataFrame, namespaces: DataFrame) -> DataFrame:
    """p, iri, first: the first listed namespace that occurs in each distinct predicate.

    The list comes as one array in order of priority, from a subquery of its own.
    """
    listed = namespaces.agg(F.array_sort(F.collect_list(F.struct("priority", "prefix", "namespace")))).scalar()
    named = predicates.select("p").distinct().select("p", strip_angle_brackets(F.col("p")).alias("iri"), listed.alias("listed"))
    return named.select("p", "iri", first_namespace(F.col("iri"), F.col("listed")).alias("first"))


def predicate_prefixed_names(predicates: DataFrame, namespaces: DataFrame) -> DataFrame:
    """p, prefix, short_name: prefix of the first listed namespace in the IRI, '' if none."""
    return _first_namespaces(predicates, namespaces).select(
        "p", F.coalesce("first.prefix", F.lit("")).alias("prefix"), short_name(F.col("iri")).alias("short_name")
    )


def predicate_namespaces(predicates: DataFrame, namespaces: DataFrame) -> DataFrame:
    """p, priority: the namespace each predicate falls under (NULL if none)."""
    return _first_namespaces(predicates, namespaces).select("p", "first.priority")


def namespace_usage(usage: DataFrame, namespaces: DataFrame) -> DataFrame:
    """priority, prefix, namespace, n_predicates, n_triples per listed namespace.

    ``usage`` is predicate_usage. Predicates under no listed namespace form
    one more row with NULL priority, present only when there are some.
    """
    assigned = predicate_namespaces(usage, namespaces).join(usage, "p")
    per_namespace = assigned.groupBy("priority").agg(
        F.count(F.lit(1)).alias("n_predicates"), F.sum("usage").cast("bigint").alias("n_triples")
    )
    listed = namespaces.select("priority", "prefix", "namespace")
    known = listed.join(per_namespace, "priority", "left").select(
        "priority",
        "prefix",
        "namespace",
        F.coalesce("n_predicates", F.lit(0)).cast("bigint").alias("n_predicates"),
        F.coalesce("n_triples", F.lit(0)).cast("bigint").alias("n_triples"),
    )
    unknown = per_namespace.filter(F.col("priority").isNull()).select(
        F.col("priority").cast("int"),
        F.lit(None).cast("string").alias("prefix"),
        F.lit(None).cast("string").alias("namespace"),
        "n_predicates",
        "n_triples",
    )
    return known.unionByName(unknown)
