"""Stupid-backoff language-model scores of documents, from n-gram counts over all of them.

Documents are dealt into blocks of bounded size. A block names each of its
n-grams once, with its count. The count table is partitioned by ranges of the
n-grams' hashes; each part adds up what the blocks named and answers every block
with the totals, in the order of its hashes. The block joins them to its n-grams.
So an n-gram travels once for each block, and its total without its name.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tabulae.llm.staging import documents

BACKOFF = 0.4
# A pair of words counts as seen if it occurs this often; its own occurrence alone says nothing.
MIN_PAIRS = 2
WORD = r"[^\x20\x09-\x0D]+"
# Text of one block. The number of blocks, and of parts of the count table, follows from the size of
# all texts; for far larger collections raise it along with the executors' memory.
BLOCK_BYTES = 16 << 20


class _WordHashes(dict):
    """The hash of each word asked for, computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = before * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return mixed ^ (mixed >> np.uint64(29))


def exploded_ngrams(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text; then for every word its hash, the hash of its pair with the one before, and whether it has one."""
    hash_of = _WordHashes().__getitem__
    # Splitting bytes splits at ASCII white space only. One text's words at a time are held as objects.
    split = (text.lower().encode("utf-8", "surrogatepass").split() for text in texts)
    hashes = [np.fromiter(map(hash_of, words), np.uint64, len(words)) for words in split]
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    word = np.concatenate(hashes)
    follows = np.ones(len(word), bool)
    follows[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    return sizes, word.view(np.int64), _pair_hashes(np.roll(word, 1), word).view(np.int64), follows


def _distinct(word: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a block's words and pairs in ascending order, and how often each occurs."""
    return np.unique(np.concatenate([word, pair]), return_counts=True)


def _block_counts(block: pd.DataFrame, parts: int) -> pd.DataFrame:
    """One row for each part of the count table: the hashes of its range that the block has, and their counts."""
    _, word, pair, follows = exploded_ngrams(block["text"])
    grams, counts = _distinct(word, pair[follows])
    width = (1 << 64) // parts + 1
    cuts = np.searchsorted(grams, np.array([i * width - (1 << 63) for i in range(1, parts)], np.int64))
    rows = pd.DataFrame({"part": np.arange(parts), "block": block["block"].iloc[0], "grams": np.split(grams, cuts), "n": np.split(counts.astype(np.int32), cuts)})
    return rows[rows["grams"].map(len) > 0]


def _part_totals(part: pd.DataFrame) -> pd.DataFrame:
    """The same rows with the totals over all blocks in place of the hashes."""
    _, places = np.unique(np.concatenate(part["grams"].to_list()), return_inverse=True)
    totals = np.bincount(places, np.concatenate(part["n"].to_list()))[places].astype(np.int64)
    ends = np.cumsum(part["grams"].map(len).to_numpy())[:-1]
    return pd.DataFrame({"block": part["block"], "part": part["part"], "totals": [_packed(t) for t in np.split(totals, ends)]})


def _packed(totals: np.ndarray) -> bytes:
    """Numbers in the fewest bytes that hold the largest, after one byte that tells how many."""
    kind = np.min_scalar_type(totals.max())
    return bytes([kind.itemsize]) + totals.astype(kind).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.float64)


def _scored(block: pd.DataFrame, answers: pd.DataFrame, total: int) -> pd.DataFrame:
    sizes, word, pair, follows = exploded_ngrams(block["text"])
    # Parts are ascending ranges, so their answers in order line up with the block's hashes in order.
    grams, _ = _distinct(word, pair[follows])
    found = np.concatenate([np.empty(0), *map(_unpacked, answers.sort_values("part")["totals"]), [1.0]])
    table = pd.Index(grams)
    # Where a text starts there is no pair to find; that place, -1, is the last number and is not used.
    n_word, n_pair = found[table.get_indexer(word)], found[table.get_indexer(pair)]
    seen = follows & (n_pair >= MIN_PAIRS)
    scores = np.where(seen, np.log(n_pair) - np.log(np.roll(n_word, 1)), np.log(n_word) + math.log(BACKOFF / total))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    sums = np.bincount(owner, scores, len(sizes))
    return pd.DataFrame({"id": block["id"], "n_words": sizes, "log_score": pd.Series(sums, block.index).where(sizes > 0)})


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words`` and ``log_score``, the sum over its words.

    A word after another scores count(pair) / count(word before) if the pair
    occurs ``MIN_PAIRS`` times or more in all documents, else ``BACKOFF`` times
    the word's share of all words. Words are in lower case and split at ASCII
    white space. A null or blank text has no words and a null score. Null and
    repeated ids are carried as they are; other columns are ignored; an empty
    table gives an empty one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size, total = rows.agg(F.sum(F.octet_length("text")), F.sum(F.regexp_count("text", F.lit(WORD)))).first()
    blocks = (size or 0) // BLOCK_BYTES + 1
    # Both groupings below read the texts from one shuffle by block.
    dealt = rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias("block"), "id", "text")

    def count(block: pd.DataFrame) -> pd.DataFrame:
        return _block_counts(block, blocks)

    counts = dealt.groupBy("block").applyInPandas(count, "part long, block long, grams array<long>, n array<int>")
    answers = counts.groupBy("part").applyInPandas(_part_totals, "block long, part long, totals binary")
    scores = StructType([StructField("id", rows.schema["id"].dataType), StructField("n_words", LongType()), StructField("log_score", DoubleType())])

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return _scored(block, answers, total or 1)

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, scores).withColumnRenamed("id", id_col)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document's wording is by the word pairs of the whole collection."""
    return score_documents(documents(spark, data_dir))
