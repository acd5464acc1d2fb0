"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split by a pattern. A piece that is itself in the vocabulary is found
through a minimal perfect hash. Any other piece is merged from its bytes: a heap
holds the ranks of adjacent pairs, and a linked list joins what is left of them.
"""

from __future__ import annotations

import heapq
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tabulae.llm.staging import documents
from tabulae.llm.tokenizer_files import SPLIT_PATTERN, parse_ranks, read_ranks

KEYS_PER_BUCKET = 4
# Encoded pieces that a worker keeps for reuse; it starts afresh when they are full.
KEPT_PIECES = 1_000_000
TRIES = 256


def _slots(hashes: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    """A slot for each hash and displacement, by one round of multiply and fold."""
    mixed = (hashes ^ (shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xFF51AFD7ED558CCD)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps each of n distinct byte strings to its own slot of n; any other string to some slot.

    Keys fall into small buckets. From the fullest bucket on, each gets the
    first displacement that sends its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = max(1, len(keys)), max(1, len(keys) // KEYS_PER_BUCKET)
        hashes = self.hashes(keys)
        bucket = (hashes >> np.uint64(20)) % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(keys) else []
        self.shift, free = np.zeros(self.buckets, np.int64), np.ones(self.size, bool)
        for group in sorted(groups, key=len, reverse=True):
            start = 0
            while True:
                tries = np.arange(start, start + TRIES)
                slots = _slots(hashes[group][None, :], tries[:, None], self.size)
                fits = free[slots].all(axis=1)
                if len(group) > 1:
                    fits &= (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
                if fits.any():
                    break
                start += TRIES
            found = int(fits.argmax())
            self.shift[bucket[group[0]]] = start + found
            free[slots[found]] = False

    @staticmethod
    def hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))

    def slots(self, keys: list[bytes]) -> np.ndarray:
        hashes = self.hashes(keys)
        return _slots(hashes, self.shift[(hashes >> np.uint64(20)) % np.uint64(self.buckets)], self.size)


class ByteBPE:
    """Encodes texts to packed unsigned 32-bit ids and decodes them to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split, self.size = regex.compile(pattern).findall, max(ranks.values()) + 2
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        # Two ids side by side, as one number, and the id of the token they spell.
        self.joined = {
            ranks[token[:i]] * self.size + ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        }
        tokens = list(ranks)
        self.perfect = PerfectHash(tokens)
        self.slot_tokens: list[bytes] = [b""] * len(tokens)
        for slot, token in zip(self.perfect.slots(tokens).tolist(), tokens):
            self.slot_tokens[slot] = token
        self.slot_ids = [ranks[t].to_bytes(4, "little") if t else b"" for t in self.slot_tokens]
        # ``size`` leaves one number free, so a merged side (-1) never looks like a pair.
        self.byte_pairs = {(token[0], token[1]): rank for token, rank in ranks.items() if len(token) == 2}
        spelled = {rank: token for token, rank in ranks.items()}
        self.bytes_of = pa.array([spelled.get(i) for i in range(self.size)], pa.large_binary())
        self.kept: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Join the adjacent pair of lowest rank, leftmost first, until no pair is in the vocabulary."""
        n, get, size, push, pop = len(piece), self.joined.get, self.size, heapq.heappush, heapq.heappop
        ids = [*map(self.byte_ids.__getitem__, piece), -1]  # the last stands after the bytes and joins nothing
        # The rank of each part's pair with the next one, if it is in the vocabulary.
        ranks = [*map(self.byte_pairs.get, zip(piece, piece[1:])), None]
        # Rank and place in one number, so that the heap compares plain integers.
        heap = [rank * n + i for i, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while heap:
            rank, i = divmod(pop(heap), n)
            if ranks[i] != rank:
                continue  # one side has been merged since
            j = after[i]
            after[i] = k = after[j]
            before[k] = i
            ids[i], ids[j], ranks[j] = rank, -1, None
            ranks[i] = right = get(rank * size + ids[k])
            if right is not None:
                push(heap, right * n + i)
            if i:
                h = before[i]
                ranks[h] = left = get(ids[h] * size + rank)
                if left is not None:
                    push(heap, left * n + h)
        return [i for i in ids if i >= 0]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not kept yet: whole ones by the perfect hash, the rest by merging."""
        data = [p.encode("utf-8", "surrogatepass") for p in pieces]
        for text, piece, slot in zip(pieces, data, self.perfect.slots(data).tolist()):
            whole = self.slot_tokens[slot] == piece
            self.kept[text] = self.slot_ids[slot] if whole else pack(f"<{len(ids := self.merge(piece))}I", *ids)

    def encode(self, text: str | None) -> bytes:
        pieces = self.split(text or "")
        if len(self.kept) > KEPT_PIECES:
            self.kept.clear()
        if new := [p for p in set(pieces) if p not in self.kept]:
            self._learn(new)
        return b"".join(map(self.kept.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        # The tokens taken lie side by side in one buffer, which is the text.
        values = self.bytes_of.take(pa.array(np.frombuffer(ids, "<u4"))).buffers()[2] if ids else None
        return values.to_pybytes() if values else b""


@lru_cache(1)
def _codec(rank_file: bytes) -> ByteBPE:
    return ByteBPE(parse_ranks(rank_file))


def encoded(text: Column, rank_file: bytes) -> Column:
    """Ids of a text as unsigned 32-bit little-endian integers; none for a null or empty text."""

    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(_codec(rank_file).encode)

    return F.pandas_udf(encode, BinaryType())(text)


def decoded(ids: Column, rank_file: bytes) -> Column:
    """The bytes that packed ids stand for."""

    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(_codec(rank_file).decode)

    return F.pandas_udf(decode, BinaryType())(ids)


def encode_and_decode(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``ids`` and ``decoded``, the bytes that the ids give back.

    A null text counts as empty and has no ids. Null or repeated ids are carried
    as they are; other columns are ignored; an empty table gives an empty one.
    """
    ids = docs.select(F.col(id_col), encoded(F.coalesce(F.col(text_col), F.lit("")), rank_file).alias("ids"))
    return ids.withColumn("decoded", decoded(F.col("ids"), rank_file))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    return encode_and_decode(documents(spark, data_dir), read_ranks()).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
