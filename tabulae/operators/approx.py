"""Estimates for planner statistics, cheaper than exact de-duplication.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): each
task builds a fixed-size sketch per group and only sketches are shuffled
and merged, never the values. Sketches are mergeable, so per-part sketches
can also be stored and combined later.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.operators.profile import subject_property_sets

# Sketch sizes as log2 of the register count. 2^14 registers give a relative
# standard error near 0.8%, 2^16 near 0.4%: several standard errors inside
# the 5% and 2% that per-predicate and whole-graph statistics allow.
PER_PREDICATE_LG_K = 14
GRAPH_LG_K = 16


def approx_distinct(col, lg_k: int):
    """Estimated number of distinct values of a column, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")

# Sets reported: estimated share at or above this cut.
SHARE_REPORT_CUT = 0.0075

# Predicate sets given to FP-growth, about. It keeps them in memory.
MAX_BASKETS = 100_000


def approx_predicate_cardinalities(triples: DataFrame) -> DataFrame:
    """p, approx_subjects, approx_objects from one sketch pair per predicate."""
    return triples.groupBy("p").agg(
        approx_distinct(F.col("s"), PER_PREDICATE_LG_K).alias("approx_subjects"),
        approx_distinct(F.col("o"), PER_PREDICATE_LG_K).alias("approx_objects"),
    )


def approx_distinct_triples(triples: DataFrame) -> DataFrame:
    """approx_triples, approx_subjects: sketches over all parsed lines.

    Copies of a triple hash alike, so the sketch needs no de-duplication.
    """
    return triples.agg(
        approx_distinct(F.xxhash64("s", "p", "o"), GRAPH_LG_K).alias("approx_triples"),
        approx_distinct(F.col("s"), GRAPH_LG_K).alias("approx_subjects"),
    )


def approx_property_set_shares(subject_predicates: DataFrame) -> DataFrame:
    """props, est_share for exact predicate sets with a share of 0.0075 or more.

    Every subject counts. Tasks first reduce a subject to its few distinct
    predicates, so that is all a busy subject sends.
    """
    counts = subject_property_sets(subject_predicates).groupBy("props").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("props", (F.col("n") / total).alias("est_share")).filter(
        F.col("est_share") >= SHARE_REPORT_CUT
    )


def frequent_predicate_itemsets(set_counts: DataFrame, min_share: float = 0.05, max_baskets: int = MAX_BASKETS) -> DataFrame:
    """props, n_subjects, share for predicate sets of two or more used by min_share of subjects.

    ``set_counts`` has the subjects' predicate sets, props, and exact_count, how many have each. Spark
    ML's parallel FP-growth finds the candidates. It can't weigh sets, so each enters once for
    every ``unit`` subjects that have it, rounded up: no frequent set is missed, and there are at
    most ``max_baskets`` baskets more than sets. Each candidate's subjects are then counted exactly.
    """
    frac = Fraction(min_share).limit_denominator(10**9)
    n_subjects = set_counts.agg(F.sum("exact_count")).first()[0]
    if not n_subjects:
        return set_counts.sparkSession.createDataFrame([], "props array<string>, n_subjects bigint, share double")
    unit = -(-n_subjects // max_baskets)
    copies = F.ceil(F.col("exact_count") / unit)
    n_baskets = set_counts.agg(F.sum(copies)).first()[0]
    baskets = set_counts.select("props", F.explode(F.sequence(F.lit(1).cast("bigint"), copies))).select("props")
    support = float(frac * n_subjects / (unit * n_baskets)) * (1 - 1e-9)
    model = FPGrowth(itemsCol="props", minSupport=support, minConfidence=1.0).fit(baskets)
    candidates = model.freqItemsets.select(F.array_sort("items").alias("candidate")).filter(F.size("candidate") > 1)
    # A set that includes a candidate has its first predicate, so only such sets are compared with it.
    members = set_counts.select("props", "exact_count", F.explode("props").alias("first"))
    found = (
        candidates.withColumn("first", F.col("candidate")[0])
        .join(members, "first")
        .filter(F.size(F.array_except("candidate", "props")) == 0)
        .groupBy(F.col("candidate").alias("props"))
        .agg(F.sum("exact_count").alias("n_subjects"))
    )
    exact = (F.col("n_subjects").cast("decimal(38,0)") * F.lit(frac.denominator)) >= (
        F.lit(frac.numerator) * F.lit(n_subjects)
    ).cast("decimal(38,0)")
    return found.filter(exact).select("props", "n_subjects", (F.col("n_subjects") / F.lit(n_subjects)).alias("share"))
