"""Draw documents that resemble a target collection, by importance resampling over hashed n-grams.

Runs of one to three words are hashed to buckets. A bucket's gain says how much
commoner it is in the target than in all documents; a document weighs the sum
of its gains. Gumbel noise on the weights and the highest scores give a draw
without replacement. Checksums are computed for many n-grams at once: distinct
ones of equal length form a matrix of bytes, whose columns update all of them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulae.llm.staging import documents, staged
from tabulae.llm.word_runs import word_runs

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
# Words hashed together: more find more repeats and take more memory.
CHUNK_WORDS = 1 << 18
# Hardly any n-grams share a length beyond this, so each is hashed on its own.
MATRIX_BYTES = 128


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def checksums(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of every given stretch of ``data``, one matrix for each length."""
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else ():
        size = int(lengths[rows[0]])
        if size > MATRIX_BYTES:
            found[rows] = [zlib.crc32(data[s : s + size]) for s in starts[rows].tolist()]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), size)[starts[rows]]
        state = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            state = CRC_TABLE[(state ^ column) & 0xFF] ^ state >> 8
        found[rows] = ~state
    return found


def _first_places(codes: np.ndarray, distinct: int) -> np.ndarray:
    first = np.empty(distinct, np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return first


def _chunk_buckets(words: list[bytes], run: np.ndarray, old: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(place of the last word, bucket) of every n-gram within a run that ends in a new word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    codes, known = pd.factorize(np.array(words, object))
    grams, distinct = codes, len(known)
    places, owners, starts, lengths, offset = [], [], [], [], 0
    for n in range(1, LONGEST_RUN + 1):
        if n > 1:  # an n-gram is the one before it with one more word
            grams, seen = pd.factorize(grams[:-1] * np.int64(len(known)) + codes[n - 1 :])
            distinct = len(seen)
        first = _first_places(grams, distinct)
        starts.append(ends[first] - sizes[first])
        lengths.append(ends[first + n - 1] - starts[-1])
        last = np.arange(n - 1, len(words))
        valid = (run[: len(grams)] == run[n - 1 :]) & ~old[n - 1 :]
        places.append(last[valid])
        owners.append(grams[valid] + offset)
        offset += distinct
        if len(grams) < 2:
            break
    found = checksums(b" ".join(words), np.concatenate(starts), np.concatenate(lengths)) % np.uint32(buckets)
    return np.concatenate(places), found[np.concatenate(owners)].astype(np.int64)


def ngram_buckets(texts: Iterable[str | None], buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, bucket) of all n-grams, in chunks, and the text number of each word in the chunk."""
    words: list[bytes] = []
    runs: list[tuple[int, int, int]] = []  # text, words carried over from its last run, words in all

    def chunk() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text, carried, size = np.array(runs, np.int64).T
        old = np.arange(len(words)) - np.repeat(np.cumsum(size) - size, size) < np.repeat(carried, size)
        owner = np.repeat(text, size)
        place, found = _chunk_buckets(words, np.repeat(np.arange(len(runs)), size), old, buckets)
        return owner[place], found, owner[~old]

    for number, text in enumerate(texts):
        before: list[bytes] = []
        for new in word_runs(text):
            if new:
                runs.append((number, len(before), len(before) + len(new)))
                words += before + new
                before = (before + new)[1 - LONGEST_RUN :]
            if len(words) >= CHUNK_WORDS:
                yield chunk()
                words, runs = [], []
    if words:
        yield chunk()


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """N-grams of a table of texts in each bucket, summed within tasks first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found, _ in ngram_buckets(batch["text"], buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    # At most one row for each bucket reaches the driver, whatever the input's size.
    rows = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    for row in rows:
        total[row["bucket"]] = row["n"]
    return total


def gains(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, the log of its share in the target over its share in all texts, in thousandths, rounded down."""
    n, s, t = len(every), float(every.sum()), float(target.sum())
    ratios = ((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)) for a, b in zip(every.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weights(text: Column, gain: np.ndarray) -> Column:
    def weigh(texts: pd.Series) -> pd.DataFrame:
        out = np.zeros((3, len(texts)), np.int64)
        for owner, found, word_owner in ngram_buckets(texts, len(gain)):
            np.add.at(out[0], owner, gain[found])
            out[1] += np.bincount(owner, minlength=len(texts))
            out[2] += np.bincount(word_owner, minlength=len(texts))
        return pd.DataFrame(dict(zip(("weight", "n_features", "n_words"), out)))

    return F.pandas_udf(weigh, "weight long, n_features long, n_words long")(text)


def gumbel_thousandths(key: Column, seed: int) -> Column:
    """Standard Gumbel noise in thousandths, rounded down, that depends only on the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(scored: DataFrame, wanted: int) -> DataFrame:
    """``scored`` with ``rank`` by falling score, then id, for the first ``wanted`` rows; null for the others.

    Rows are dealt out by range. Each range is numbered on its own, from the
    number of rows in the ranges before it, so no task sees all rows.
    """
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), "row"]
    ranges = staged(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "score_ranges")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n"))  # one row for each task of the sort
    before = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("before")
    return ranges.join(F.broadcast(before), "range").withColumn("rank", number).withColumn(
        "rank", F.when(F.col("rank") <= wanted, F.col("rank"))
    )


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = 42
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_features, weight, score and rank, which is null for rows not drawn.

    ``target`` needs only ``text``. Of the rows with ``least_words`` words or more,
    ``percent`` in a hundred are drawn. A null or empty text has no n-grams and
    weighs 0. Repeated rows and ids get a row each, with one noise value for one
    id; a missing id counts as an empty one and sorts last; which of two equal rows
    is drawn is open. Other columns are ignored; an empty table gives an empty one,
    and an empty target favours what is rare.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    weighed = docs.select("doc_id", _weights(F.col("text"), gain).alias("w")).select("doc_id", "w.*")
    scored = staged(
        weighed.select("*", (F.col("weight") + gumbel_thousandths(F.col("doc_id"), seed)).alias("score"), F.monotonically_increasing_id().alias("row")),
        "document_weights",
    )
    long_enough = F.col("n_words") >= least_words
    wanted = percent * scored.filter(long_enough).count() // 100
    columns = ("doc_id", "n_features", "weight", "score")
    others = scored.filter(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked(scored.filter(long_enough), wanted).select(*columns, F.col("rank").cast("long").alias("rank")).unionByName(others)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark's texts and draw one in twenty."""
    return draw_like_target(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
