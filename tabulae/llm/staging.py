"""Intermediate tables on shared storage, so that no step is computed twice or lost with an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.session import run_folder
from tabulae.sources.storage import stage


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the session's checkpoint folder and read it back."""
    return stage(df, f"{run_folder(df.sparkSession, name)}/table")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def send_short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark send at most ``rows`` texts to Python at once, so that workers stay small; a lower setting stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key))
    if not 0 < now <= rows:
        spark.conf.set(key, str(rows))


def told_apart(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``doc``, the stored rows of ``docs`` with all their columns, and ``row``: it differs for every row and sorts by id, missing ids last.

    The numbers in ``row`` hold only for the stored rows, which is why they are stored.
    """
    row = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("n"))
    return staged(docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row")), "rows_told_apart")


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``told_apart`` whose ``row`` is not among ``dropped``, with the columns they had before."""
    gone = dropped.select(F.col("row.n").alias("gone"))
    return rows.join(gone, F.col("row.n") == F.col("gone"), "left_anti").select("doc.*")
