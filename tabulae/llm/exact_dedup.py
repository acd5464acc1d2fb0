"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size. The distinct blocks get integer names,
then each pair of adjacent names gets a name, and so on until one name is left
per text. Names are given to sorted distinct contents, never to hashes alone, so
two texts share a name exactly if they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulae.llm.staging import documents, staged, told_apart, without_rows

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_CHARS = 4096
# Names are dealt out in this many independent ranges, so that no task sorts all blocks.
RANGE_BITS = 20


def _named(contents: DataFrame, *columns: str) -> DataFrame:
    """A ``name`` for each row of distinct contents: its range, then its place in the sorted range."""
    place = F.row_number().over(Window.partitionBy("range").orderBy(*columns))
    return contents.withColumn("range", F.shiftrightunsigned(F.xxhash64(*columns), 64 - RANGE_BITS)).select(
        *columns, F.shiftleft("range", 63 - RANGE_BITS).bitwiseOR(place.cast("long")).alias("name")
    )


def _block_names(blocks: DataFrame) -> DataFrame:
    """(key, place, blocks, name) from (key, place, blocks, block).

    Contents travel once, to be made distinct and told apart where their hashes
    agree: ``twin`` numbers the different blocks of one hash. After that, hash
    and twin stand for the block exactly and names are joined on numbers.
    """
    hashed = blocks.withColumn("hash", F.xxhash64("block"))
    twins = Window.partitionBy("hash").orderBy("block")
    distinct = hashed.select("hash", "block").distinct().withColumn("twin", F.row_number().over(twins))
    distinct = staged(distinct.select("hash", "twin", F.when(F.col("twin") > 1, F.col("block")).alias("block")), "blocks")
    clashes = distinct.filter("twin > 1")
    placed = hashed.join(clashes, ["hash", "block"], "left").select("key", "place", "blocks", "hash", F.coalesce("twin", F.lit(1)).alias("twin"))
    return placed.join(_named(distinct.select("hash", "twin"), "hash", "twin"), ["hash", "twin"]).select("key", "place", "blocks", "name")


def _pair_names(names: DataFrame) -> DataFrame:
    """Half as many names per text: each even place with its right neighbour, or with 0 at the end."""
    side = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
    pairs = names.groupBy("key", "blocks", F.shiftright("place", 1).alias("half")).agg(
        side(0).alias("left"), F.coalesce(side(1), F.lit(0)).alias("right")
    )
    pairs = staged(pairs, "name_pairs")
    return pairs.join(_named(pairs.select("left", "right").distinct(), "left", "right"), ["left", "right"]).select(
        "key", F.col("half").alias("place"), F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"), "name"
    )


def _blocks(text: Column) -> Column:
    """The text's blocks in order; an empty text is one empty block."""
    return F.when(F.length(text) <= BLOCK_CHARS, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0)))


def text_identities(texts: DataFrame) -> DataFrame:
    """(key, size, name) from (key, text): texts are equal exactly if size and name are.

    ``size`` is the number of blocks. A key may repeat if its text does.
    """
    blocks = texts.select("key", _blocks(F.col("text")).alias("parts")).select(
        "key", F.size("parts").alias("blocks"), F.posexplode("parts").alias("place", "block")
    )
    names = staged(_block_names(blocks).withColumn("size", F.col("blocks")), "block_names")
    done = names.filter("blocks = 1").select("key", "size", "name")
    # Texts of different length never share a name: the number of blocks is part of the identity.
    left = names.filter("blocks > 1").select("key", "place", "blocks", "name")
    sizes = names.filter("blocks > 1 AND place = 0").select("key", "size").distinct()
    finished = None
    while left.head(1):
        left = staged(_pair_names(left), "paired_names")
        ready = left.filter("blocks = 1").select("key", "name")
        finished = ready if finished is None else finished.unionByName(ready)
        left = left.filter("blocks > 1")
    if finished is not None:
        done = done.unionByName(finished.join(sizes, "key").select("key", "size", "name"))
    return done.distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without ASCII white space; null counts
    as empty. Of equal texts the row with the most characters stays, then the
    one with the smallest id; a null id loses ties. Rows that repeat both id and
    text each count and share one verdict. Other columns are ignored; an empty
    table gives an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    # Ids may repeat or be null, so a row is known by its id and a hash of its text.
    key = F.struct("id", F.xxhash64("text").alias("hash")).alias("key")
    rows = docs.select(F.col(id_col).alias("id"), F.length(text).cast("long").alias("chars"), bare.alias("text"))
    names = text_identities(rows.select(key, "text"))
    named = staged(rows.select("id", "chars", F.sha2("text", 256).alias("sha"), key).join(names, "key").drop("key"), "text_identities")
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id")))
    groups = named.groupBy("size", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
    first = F.col("best")
    return named.join(groups, ["size", "name"]).select(
        F.col("id").alias(id_col),
        first["id"].alias("keep_id"),
        "group_size",
        (F.col("id").eqNullSafe(first["id"]) & (-F.col("chars") == first["chars"])).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies but for white space, and which copy stays."""
    return exact_duplicates(documents(spark, data_dir))


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of exact copies, with all its columns; ids may repeat or be null."""
    rows = told_apart(docs)
    return without_rows(rows, exact_duplicates(rows.select("row", "doc.text"), "row").filter("NOT kept"))
