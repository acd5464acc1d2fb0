"""Choose documents that read like good ones, by importance resampling.

Two bag-of-n-grams models share hashed buckets: one counts all documents, one
the labelled good ones. A document's weight is the ratio of its probabilities
under the two. Adding Gumbel noise to the log-weights and keeping the highest
draws documents in proportion to their weights, without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tabulae.llm.staging import documents, staged

BUCKETS = 1 << 20
# Labelled documents the target model is fitted on, the first by a hash of their ids.
TARGET_DOCS = 20_000
# Expected n-grams added to both sides of a ratio, so that rare buckets say little.
PRIOR = 3.0


def ngram_buckets(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """A bucket for each word and each pair of adjacent words, in lower case."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ one[1:]
    return (np.concatenate((one, two)) % np.uint64(buckets)).astype(np.int64)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, target, every): n-grams in the target and in all rows of (target, text), summed within tasks first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, every = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            for chosen, text in zip(batch["target"], batch["text"]):
                found = ngram_buckets(text, buckets)
                np.add.at(every, found, 1)
                if chosen:
                    np.add.at(target, found, 1)
        used = np.flatnonzero(every)
        yield pd.DataFrame({"bucket": used, "target": target[used], "every": every[used]})

    sums = docs.mapInPandas(count, "bucket long, target long, every long").groupBy("bucket")
    return sums.agg(F.sum("target").alias("target"), F.sum("every").alias("every"))


def log_ratios(counts: DataFrame, buckets: int = BUCKETS, prior: float = PRIOR) -> np.ndarray:
    """For each bucket, the log of its share in the target over its share in all documents.

    The table holds at most ``buckets`` rows whatever the input's size, so it
    may be collected, in columns, and sent to every task.
    """
    rows = counts.toArrow()
    target, every = np.zeros(buckets), np.zeros(buckets)
    place = rows["bucket"].to_numpy()
    target[place], every[place] = rows["target"].to_numpy(), rows["every"].to_numpy()
    expected = every * (target.sum() / max(1.0, every.sum()))
    return np.log((target + prior) / (expected + prior)).astype(np.float32)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """The document's log-probability under the target model less that under the model of all."""

    def weigh(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: float(ratios[ngram_buckets(t, len(ratios))].sum(dtype=np.float64)))

    return F.pandas_udf(weigh, DoubleType())(F.coalesce(text, F.lit("")))


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends only on the key and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, target_docs: int = TARGET_DOCS, seed: int = 11) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``log_weight``, ``score`` (with noise) and ``kept``.

    The target is labelled documents of good quality that are not toxic, at most
    ``target_docs``. The highest scores are kept: ``share`` of all documents, by
    default the share of good ones among labelled documents. Rows at the last
    score all stay. A null or empty text has weight 0. Null and repeated ids get
    a row each; other columns are ignored; an empty table gives an empty one.
    With no labels, weights are all 0 and ``share`` is 1 unless given.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        (F.min("quality") - F.max(F.coalesce("toxic", F.lit(0))) > 0).alias("good")
    )
    if share is None:
        share = known.agg(F.avg(F.col("good").cast("double"))).first()[0]
        share = 1.0 if share is None else share
    chosen = known.filter("good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_docs).select("doc_id", F.lit(True).alias("target"))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left").select(F.coalesce("target", F.lit(False)).alias("target"), "text")
    ratios = log_ratios(bucket_counts(marked))
    scored = staged(docs.select("doc_id", log_weight(F.col("text"), ratios).alias("log_weight")).withColumn("score", F.col("log_weight") + gumbel(F.col("doc_id"), seed)), "weights")
    cut = cutoff(scored, share)
    return scored.withColumn("kept", F.col("score") >= F.lit(cut))


def cutoff(scored: DataFrame, share: float) -> float:
    """The exact score that the highest ``share`` of the rows reach, found by narrowing a range of scores.

    Each pass counts the rows in a thousand equal steps of the range; nothing is
    sorted and no score is collected.
    """
    total, low, high = scored.agg(F.count("*"), F.min("score"), F.max("score")).first()
    wanted = round(share * total)
    if not total or wanted >= total:
        return float("-inf")
    if wanted <= 0:
        return float("inf")
    above = 0
    while low < high:
        width = (high - low) / 1000
        step = F.least(F.floor((F.col("score") - low) / width), F.lit(999)) if width > 0 else F.lit(0)
        inside = scored.filter(F.col("score").between(low, high)).groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high"))
        for row in inside.orderBy(F.desc("step")).collect():
            if above + row["n"] >= wanted:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return low


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to train on: those most like labelled good ones, drawn by importance."""
    return resample(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
