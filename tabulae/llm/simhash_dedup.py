"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Close fingerprints are found around the code words of a covering code. The 64
bits hold two blocks of 31 bits and two spare bits. Every 31-bit block is at
most one bit from a word of the Hamming code, its home anchor. If two
fingerprints differ in t bits or fewer, they differ in at most ``FIRST_BITS``
bits of the first block or in at most t - ``FIRST_BITS`` - 1 bits of the second.
So one of them, sent in that block to every anchor within the covering radius
plus that number of bits, meets the other one at its home anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabulae.llm.components import components
from tabulae.llm.fingerprints import simhash
from tabulae.llm.staging import documents, staged, told_apart, without_rows

BLOCK_BITS = 31
COVERING_RADIUS = 1
FIRST_BITS = 1
# Fingerprints at home at one anchor that one task compares; busier anchors are split.
HOMES_PER_CELL = 4096
# Distinct fingerprints that one task sends to their anchors.
FINGERPRINTS_PER_TASK = 20_000


def _syndrome(bits: Column) -> Column:
    """The place, from 1, of the bit that leads from a block to its code word; 0 on a code word."""
    checks = [sum(1 << (place - 1) for place in range(1, BLOCK_BITS + 1) if place >> i & 1) for i in range(5)]
    return sum((F.bit_count(bits.bitwiseAND(F.lit(c))) % 2 * (1 << i) for i, c in enumerate(checks)), F.lit(0))


def _moves(spark: SparkSession, max_bits: int) -> DataFrame:
    """For each block and syndrome, the bit patterns that lead to an anchor in reach: a few thousand rows."""
    rows = []
    for block, bits in enumerate((FIRST_BITS, max_bits - FIRST_BITS - 1)):
        for n in range(COVERING_RADIUS + max(bits, 0) + 1):
            for places in combinations(range(1, BLOCK_BITS + 1), n):
                syndrome = int(np.bitwise_xor.reduce(np.array((0, *places))))
                rows.append((block, syndrome, sum(1 << (p - 1) for p in places), n <= COVERING_RADIUS))
    return spark.createDataFrame(rows, "block int, syndrome int, move long, home boolean")


def _compare(max_bits: int):
    """Within each cell, link every fingerprint to those at home there; homes sort first.

    Only the homes of the current cell stay in memory. A link is left out if
    earlier links of the same task already connect its two ends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.get(x, x)) != x:
                parent[x] = x = parent.get(up, up)
            return x

        held_key, held = None, np.empty(0, np.int64)
        for batch in batches:
            anchor, cell, fp = (batch[c].to_numpy(zero_copy_only=False) for c in ("anchor", "cell", "fingerprint"))
            home = batch["home"].to_numpy(zero_copy_only=False)
            if not len(fp):
                continue
            if held_key == (anchor[0], cell[0]):  # the cell goes on from the last batch
                n = len(held)
                anchor, cell = (np.concatenate((np.full(n, x[0]), x)) for x in (anchor, cell))
                fp, home = np.concatenate((held, fp)), np.concatenate((np.ones(n, bool), home))
            first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1]))))
            size = np.diff(np.append(first, len(fp)))
            homes = np.add.reduceat(home.astype(np.int64), first)
            row, start, left = np.arange(len(fp)), np.repeat(first, size), np.repeat(homes, size)
            found = []
            for k in range(int(homes.max(initial=0))):
                still = left > k
                row, start, left = row[still], start[still], left[still]
                near = np.bitwise_count((fp[row] ^ fp[start + k]).view(np.uint64)) <= max_bits
                found += zip(fp[row[near]].tolist(), fp[start[near] + k].tolist())
            links = []
            for a, b in found:
                if (x := root(a)) != (y := root(b)):
                    parent[x] = y
                    links.append((a, b))
            yield pa.RecordBatch.from_pydict(
                {"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())}
            )
            held_key = (anchor[-1], cell[-1])
            held = fp[first[-1] : first[-1] + homes[-1]].copy()

    return run


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints differing in ``max_bits`` or fewer bits.

    Links already implied by others may be left out, so a group of near copies
    gives links in proportion to its fingerprints and not to their pairs.
    """
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be between 0 and 6")
    fp, moves = F.col("fingerprint"), _moves(fingerprints.sparkSession, max_bits)
    low = (1 << BLOCK_BITS) - 1
    distinct = staged(fingerprints.select("fingerprint").distinct(), "distinct_fingerprints")
    # Each becomes many rows below, so they are dealt out by their number and not by their small size.
    blocks = distinct.repartition(distinct.count() // FINGERPRINTS_PER_TASK + 1).select(
        "fingerprint",
        F.posexplode(F.array(fp.bitwiseAND(F.lit(low)), F.shiftrightunsigned(fp, BLOCK_BITS).bitwiseAND(F.lit(low)))).alias("block", "bits"),
    )
    visits = (
        blocks.withColumn("syndrome", _syndrome(F.col("bits")).cast("int"))
        .join(F.broadcast(moves), ["block", "syndrome"])
        .select(
            F.col("bits").bitwiseXOR(F.col("move")).bitwiseOR(F.shiftleft(F.col("block").cast("long"), BLOCK_BITS)).alias("anchor"),
            "fingerprint",
            "home",
        )
    )
    # A busy anchor's homes are dealt to several cells; what visits the anchor goes to all of them.
    busy = staged(
        visits.filter("home").groupBy("anchor").count().filter(F.col("count") > HOMES_PER_CELL)
        .select("anchor", F.ceil(F.col("count") / HOMES_PER_CELL).cast("int").alias("cells")),
        "busy_anchors",
    )
    cells = F.coalesce("cells", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), cells).cast("int")
    visits = visits.join(busy, "anchor", "left").select(
        "anchor", "fingerprint", F.explode(F.sequence(F.lit(0), cells - 1)).alias("cell"), (F.col("home") & (F.col("cell") == own)).alias("home")
    ) if busy.head(1) else visits.withColumn("cell", F.lit(0))
    return (
        visits.repartition("anchor", "cell")
        .sortWithinPartitions("anchor", "cell", F.desc("home"))
        .mapInArrow(_compare(max_bits), "a long, b long")
    )


def _simhashes(text: Column, shingle: int, seed: int) -> Column:
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle, seed) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(fingerprints, LongType())(text)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4, seed: int = 42
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in ``max_bits`` or fewer
    bits; ``component_id`` is the smallest id that links lead to, its own
    included. A null, empty or blank text has the fingerprint zero and is linked
    like any other. Repeated rows each give a row. A null id is never a
    ``component_id`` unless no document of the group has an id. Other columns
    are ignored; an empty table gives an empty one.
    """
    prints = staged(
        docs.select(
            F.col(id_col).alias("id"), _simhashes(F.col(text_col), shingle, seed).alias("fingerprint")
        ),
        "fingerprints",
    )
    joined = components(close_fingerprints(prints, max_bits), "a", "b").select(F.col("node").alias("fingerprint"), "component")
    groups = (
        prints.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
        .join(joined, "fingerprint", "left")
        .select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    )
    smallest = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labels = staged(groups.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint_groups")
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(documents(spark, data_dir))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The row of smallest id of each group of near duplicates, with all its columns; ids may repeat or be null."""
    rows = told_apart(docs)
    return without_rows(rows, near_duplicates(rows.select("row", "doc.text"), "row").filter(F.col("row") != F.col("component_id")))
