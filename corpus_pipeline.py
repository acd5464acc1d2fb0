"""Turn raw documents into packed training sequences.

Each stage reads what the one before it kept: low-quality and toxic documents go,
then exact copies, then near copies; personal data is replaced; what is left is
tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulae.llm import exact_dedup, packing, private_spans, quality_rules, simhash_dedup
from tabulae.llm.staging import documents, send_short_batches, staged
from tabulae.llm.tokenizer_files import read_ranks
from tabulae.session import RunFolders


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    send_short_batches(spark)
    return quality_rules.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    send_short_batches(spark)
    return simhash_dedup.one_of_each_group(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return private_spans.redacted_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    send_short_batches(spark)
    return packing.pack(docs, read_ranks())


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("private data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of all documents that pass every stage.

    Each stage's result is stored; what the stages before it stored is then deleted. Documents
    are judged row by row, so ids may repeat or be null. Null, empty and very short texts go in
    the first stage. Further columns are carried along up to packing, whatever their names. An
    empty table gives no pieces.
    """
    docs = documents(spark, data_dir)
    with RunFolders(spark) as folders:
        for name, stage in STAGES[:-1]:
            docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
            folders.keep_newest()
    return STAGES[-1][1](spark, docs, data_dir)
