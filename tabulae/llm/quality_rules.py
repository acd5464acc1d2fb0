"""Keep or drop documents by fixed limits and by rules learned from labelled ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tabulae.llm.decision_list import Rule, first_matching_rule, learn_rules
from tabulae.llm.staging import documents, staged
from tabulae.llm.text_statistics import FIELDS, stems, text_statistics

# Labelled documents the rules are learned from, the first by a hash of their ids.
TRAINING_DOCS = 20_000
# A word stem is flagged if this many labelled toxic documents hold it, and hardly any others do.
FLAG_DOCS, FLAG_PRECISION = 4, 0.97

RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words_share": ("n_repeat_words", "n_words"),
    "distinct_words_share": ("n_distinct_words", "n_words"),
    "capitals_share": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}
FEATURES = ("n_words", "n_dup_lines", "n_flagged_words", *RATIOS)


def _statistics(text: Column, flagged: frozenset[str] = frozenset()) -> Column:
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t, flagged) for t in texts], columns=list(FIELDS), dtype="int64")

    return F.pandas_udf(counts, StructType([StructField(f, LongType()) for f in FIELDS]))(text)


def _with_ratios(stats: DataFrame) -> DataFrame:
    return stats.withColumns({name: F.coalesce(F.try_divide(a, b), F.lit(0.0)) for name, (a, b) in RATIOS.items()})


def _flagged_stems(sample: DataFrame) -> frozenset[str]:
    """Stems of words that only labelled toxic documents use, from (toxic, text)."""

    def distinct_stems(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(stems(t)) - {""}) for t in texts], dtype=object)

    words = sample.select("toxic", F.explode(F.pandas_udf(distinct_stems, ArrayType(StringType()))("text")).alias("stem"))
    counts = words.groupBy("stem").agg(F.count_if(F.col("toxic")).alias("toxic"), F.count("*").alias("docs"))
    rows = counts.filter((F.col("toxic") >= FLAG_DOCS) & (F.col("toxic") >= FLAG_PRECISION * F.col("docs")))
    return frozenset(r["stem"] for r in rows.collect())  # the size of the labelled sample bounds them


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCS) -> tuple[list[Rule], frozenset[str]]:
    """Rules for documents labelled as low quality or toxic, and the word stems they count.

    ``docs`` has doc_id and text, ``labels`` doc_id, quality and toxic (0 or 1);
    null labels count as unknown and rows with a null quality are left out. At
    most ``sample`` labelled documents are used.
    """
    chosen = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    # The sample's size is fixed, so it may be sent to every task that reads the documents.
    found = staged(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("text", (F.col("toxic") > 0).alias("toxic"), ((F.col("toxic") > 0) | (F.col("quality") < 1)).alias("bad")),
        "labelled_documents",
    )
    flagged = _flagged_stems(found)
    rows = _with_ratios(found.select("bad", _statistics(F.col("text"), flagged).alias("s")).select("bad", "s.*")).select("bad", *FEATURES)
    table = rows.toPandas().sort_values(["bad", *FEATURES], ignore_index=True)  # an order that no task changes
    return learn_rules({f: table[f].to_numpy(float) for f in FEATURES}, table["bad"].to_numpy(bool)), flagged


def judge(docs: DataFrame, rules: list[Rule], flagged: frozenset[str] = frozenset(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the statistics, ``base_failed``, ``kept`` and ``rule``.

    The base limits drop texts of fewer than 10 words and those in which over a
    fifth of the words lie in repeated passages; the learned rules judge the
    rest, and ``rule`` is the number of the first that holds. A null or empty
    text has no words and is dropped. Null or repeated ids are carried as they
    are; other columns are ignored; an empty table gives an empty one.
    """
    stats = docs.select(F.col(id_col).alias("id"), _statistics(F.col(text_col), flagged).alias("s")).select("id", "s.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = _with_ratios(stats).withColumns({"base_failed": failed, "rule": first_matching_rule(rules)})
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the base limits and by rules learned from the labels."""
    docs = documents(spark, data_dir)
    return judge(docs, *train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that the rules keep, with all their columns; each is judged by its own text."""
    # The whole row stands in for the id, so verdicts need not be joined back.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return judge(rows, *train(docs, labels), id_col="row").filter("kept").select("row.*")
