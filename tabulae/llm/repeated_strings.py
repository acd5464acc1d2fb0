"""Remove long strings that occur more than once in a collection of texts.

Every window of ``length`` bytes is filed under its seed, the rarest-looking
32-byte string in it. Equal windows have equal seeds, so the suffix array of all
texts can be built seed by seed on many machines. Windows next to each other
mostly share a seed and travel as one stretch of text, and equal stretches are
looked at once. Seeds seen once need no suffix array at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.llm.staging import documents, staged

LENGTH = 200
SEED = 32
# Different stretches of one seed whose suffixes one task sorts; those of more
# common seeds are compared window by window across the cluster.
SUFFIX_ARRAY_STRETCHES = 10_000

_BYTES = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) | np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(data: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int, int]]:
    """(seed, digest, start, windows) for each run of windows whose seed stands at the same place."""
    if len(data) < length:
        return
    hashes, span, factor = _BYTES[np.frombuffer(data, np.uint8)], 1, _FACTOR
    with np.errstate(over="ignore"):
        while span < SEED:  # each round joins the hashes of neighbouring strings of equal size
            hashes = hashes[:-span] * factor + hashes[span:]
            span, factor = 2 * span, factor * factor + np.uint64(2)
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _FACTOR
        hashes ^= hashes >> np.uint64(32)
    least = _sliding_minimum(hashes, length - SEED + 1)
    # The seed's place changes when a smaller one comes in or when it falls out on the left.
    change = (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1])
    first = np.concatenate(([0], np.flatnonzero(change) + 1))
    size = np.diff(np.append(first, len(least)))
    digest = xxhash.xxh3_64_intdigest
    for seed, a, n in zip(least[first].view(np.int64).tolist(), first.tolist(), size.tolist()):
        yield seed, digest(data[a : a + n - 1 + length]) - (1 << 63), a, n


def _common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def maximal_repeats(texts: list[bytes], length: int = LENGTH) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(size, occurrences as (text, start)) of every maximal repeat of at least ``length`` bytes.

    The stack holds the open intervals of the common-prefix tree while the
    sorted suffixes pass by. An interval is a maximal repeat if its occurrences
    have different bytes on the left or one starts its text.
    """
    suffixes = sorted((text[j:], i, j) for i, text in enumerate(texts) for j in range(len(text) - length + 1))
    stack: list[tuple[int, int]] = []  # size of the common prefix, first suffix
    for k in range(1, len(suffixes) + 1):
        shared = 0
        if k < len(suffixes):
            a, b = suffixes[k - 1][0], suffixes[k][0]
            shared = _common_prefix(a, b) if a[:length] == b[:length] else 0
        first = k - 1
        while stack and stack[-1][0] > shared:
            size, first = stack.pop()
            places = [(i, j) for _, i, j in suffixes[first:k]]
            if any(j == 0 for _, j in places) or len({texts[i][j - 1] for i, j in places}) > 1:
                yield size, places
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def _covered(pieces: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of (start, end) ranges, as ranges that don't touch."""
    out: list[list[int]] = []
    for a, b in sorted(pieces):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def _find_stretches(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *s) for key, text in zip(batch["key"], batch["text"]) for s in stretches(text.encode("utf-8", "surrogatepass"), length)]
            yield pd.DataFrame(rows, columns=["key", "seed", "digest", "start", "windows"])

    return run


def _cut_stretches(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(w["seed"], w["digest"], w["common"], data[w["start"] : w["start"] + w["windows"] - 1 + length]) for w in wanted]
            yield pd.DataFrame(rows, columns=["seed", "digest", "common", "stretch"])

    return run


def _suffix_arrays(length: int):
    """For each seed, the parts of its stretches that other stretches repeat; rows come sorted by seed."""

    def rows(batches: Iterator[pd.DataFrame]):
        for batch in batches:
            yield from zip(batch["seed"].tolist(), batch["digest"].tolist(), batch["stretch"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for seed, group in groupby(rows(batches), key=lambda r: r[0]):
            members = list({digest: (seed, digest, text) for _, digest, text in group}.values())
            texts, found = [bytes(m[2]) for m in members], {}
            for size, places in maximal_repeats(texts, length):
                for i, j in places:
                    found.setdefault(i, []).append((j, j + size))
            out += [(seed, members[i][1], a, b) for i, pieces in found.items() for a, b in _covered(pieces)]
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=["seed", "digest", "a", "b"])
                out = []
        yield pd.DataFrame(out, columns=["seed", "digest", "a", "b"])

    return run


def _windows(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (seed, digest, a, xxhash.xxh3_128_digest(bytes(text[a : a + length])))
                for seed, digest, text in zip(batch["seed"], batch["digest"], batch["stretch"]) for a in range(len(text) - length + 1)
            ]
            yield pd.DataFrame(rows, columns=["seed", "digest", "a", "window"])

    return run


def _removed(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, ranges in zip(batch["id"], batch["text"], batch["ranges"]):
                data = text.encode("utf-8", "surrogatepass")
                gone = _covered([(r["a"], r["b"]) for r in ranges]) if ranges is not None else []
                edges = [0, *(x for span in gone for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((key, len(data), len(data) - len(kept), len(gone), kept))
            yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, ranges): the parts (a, b) of each text, in bytes, that long repeated strings cover.

    ``texts`` has key and text. A key may repeat if its text does.
    """
    found = staged(texts.mapInPandas(_find_stretches(length), "key long, seed long, digest long, start int, windows short"), "stretches")
    # Equal stretches stand for each other, so any one row will do.
    one = [F.first(c).alias(c) for c in ("key", "start", "windows")]
    contents = found.groupBy("seed", "digest").agg(F.count("*").alias("copies"), *one)
    contents = staged(contents, "stretch_contents")
    kinds = contents.groupBy("seed").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    shared = contents.join(kinds, "seed").select("seed", "digest", "key", "start", "windows", (F.col("kinds") > SUFFIX_ARRAY_STRETCHES).alias("common"))
    wanted = shared.groupBy("key").agg(F.collect_list(F.struct("seed", "digest", "common", "start", "windows")).alias("wanted"))
    cut = texts.join(wanted, "key").select("text", "wanted").mapInPandas(_cut_stretches(length), "seed long, digest long, common boolean, stretch binary")
    cut = staged(cut, "shared_stretches")
    ranges = "seed long, digest long, a int, b int"
    sorted_by_seed = cut.filter("NOT common").repartition("seed").sortWithinPartitions("seed", "digest")
    partly = sorted_by_seed.mapInPandas(_suffix_arrays(length), ranges)
    windows = cut.filter("common").mapInPandas(_windows(length), "seed long, digest long, a int, window binary")
    place = F.xxhash64("digest", "a")
    often = windows.groupBy("window").agg(F.min(place).alias("p"), F.max(place).alias("q")).filter("p <> q").select("window")
    common = windows.join(often, "window").select("seed", "digest", "a", (F.col("a") + length).alias("b"))
    whole = contents.filter("copies > 1").select("seed", "digest", F.lit(0).alias("a"), (F.col("windows") + length - 1).cast("int").alias("b"))
    repeats = staged(partly.unionByName(common).unionByName(whole), "repeats")
    return (
        found.join(repeats, ["seed", "digest"])
        .groupBy("key").agg(F.collect_set(F.struct((F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b"))).alias("ranges"))
    )


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same text or another; no string crosses texts. A null
    text counts as empty. Rows that repeat an id and text are each other's
    copies. Null ids are carried as they are; other columns are ignored; an
    empty table gives an empty one.
    """
    # Ids may repeat or be null, so a row is known by a hash of its id and text.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    kind = docs.schema[id_col].dataType.simpleString()
    joined = texts.join(repeated_ranges(texts.select("key", "text"), length), "key", "left").select(F.col("id").cast("string").alias("id"), "text", "ranges")
    return joined.mapInPandas(_removed(length), "id string, n_bytes long, n_removed long, n_spans long, kept binary").withColumn("id", F.col("id").cast(kind)).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without strings of 200 bytes that occur elsewhere too."""
    return without_repeats(documents(spark, data_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
