"""Pack tokenised documents into training sequences of fixed length with little padding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.llm.staging import documents, staged
from tabulae.llm.tokenizer_files import SPLIT_PATTERN, parse_ranks, read_ranks

SEQUENCE_TOKENS = 2048
END_ID = 1
# Pieces packed together. A larger group pads less and takes more memory.
GROUP_PIECES = 4096
# Tokens that a task holds before it hands on their pieces.
HELD_TOKENS = 1 << 20


class BinTree:
    """Free space of open bins as a tournament: each node holds the most free space below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with room; its bin and the free space before it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.most[node] < size:
                node += 1
        free, bin_number = self.most[node], node - self.leaves
        self.most[node] -= size
        while node := node // 2:
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return bin_number, free


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) for items sorted from the longest to the shortest."""
    tree = BinTree(len(sizes), capacity)
    return [(number, capacity - free) for number, free in map(tree.put, sizes)]


@lru_cache(1)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(rank_file), special_tokens={})


def tokenised_pieces(docs: DataFrame, rank_file: bytes, tokens: int, id_col: str, text_col: str) -> DataFrame:
    """(id, start, length, doc_tokens, ids): each document's ids and the end id, cut at every ``tokens``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoding(rank_file).encode_ordinary
        columns = ["id", "start", "length", "doc_tokens", "ids"]
        rows, held = [], 0
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                ids = np.array([*encode(text), END_ID], "<u4")
                for start in range(0, len(ids), tokens):
                    piece = ids[start : start + tokens]
                    rows.append((key, start, len(piece), len(ids), piece.tobytes()))
                held += len(ids)
                if held >= HELD_TOKENS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema[id_col].dataType.simpleString()
    # Ids pass through as text, because pandas has no integers that may be null.
    return (
        docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .mapInPandas(cut, "id string, start long, length long, doc_tokens long, ids binary")
        .withColumn("id", F.col("id").cast(kind))
    )


def places(pieces: DataFrame, tokens: int, group_pieces: int) -> DataFrame:
    """(piece, sequence_id, offset) for a stored table of (piece, length) with distinct numbers ``piece``."""

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "piece"], ascending=[False, True])
        bins = first_fit_decreasing(group["length"].tolist(), tokens)
        base = int(group["pack"].iat[0]) << 32
        return pd.DataFrame({"piece": group["piece"], "sequence_id": [base + number for number, _ in bins], "offset": [offset for _, offset in bins]})

    groups = pieces.count() // group_pieces + 1
    return (
        pieces.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("pack"))
        .groupBy("pack")
        .applyInPandas(place, "piece long, sequence_id long, offset long")
    )


def pack(
    docs: DataFrame,
    rank_file: bytes,
    tokens: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """Pieces of all documents with their place: ``sequence_id`` and ``offset`` there.

    Columns: the id, start, length, doc_tokens, ids (unsigned 32-bit
    little-endian, left out unless ``keep_ids``), ids_crc32, sequence_id, offset.
    Longer documents are cut every ``tokens`` tokens. Pieces are dealt to groups of
    about ``group_pieces`` at random and each group is packed on its own, by length
    alone: longest first into the first sequence with room. A null or empty text
    holds only the end id. Repeated rows and null ids are packed like others; other
    columns are ignored; an empty table gives an empty one.
    """
    pieces = tokenised_pieces(docs, rank_file, tokens, id_col, text_col).withColumn("ids_crc32", F.crc32("ids"))
    pieces = staged((pieces if keep_ids else pieces.drop("ids")).withColumn("piece", F.monotonically_increasing_id()), "pieces")
    return pieces.join(places(pieces, tokens, group_pieces), "piece").drop("piece").withColumnRenamed("id", id_col)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    return pack(documents(spark, data_dir), read_ranks(), keep_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
