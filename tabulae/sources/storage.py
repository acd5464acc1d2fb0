"""Parquet and text storage for layout tables, with read-back helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Jobs submitted at once when many small tables are written; Spark runs
# them side by side and keeps the cluster busy between them.
PARALLEL_WRITES = 4


def stage(df: DataFrame, path: str, partition_by: str | None = None, file_rows: int = 0) -> DataFrame:
    """Write an intermediate table to shared storage and read it back.

    This cuts lineage: later jobs read the stored files instead of
    recomputing the plan, and a lost executor costs only its own tasks.
    ``file_rows`` limits the rows of one file, if above 0.
    """
    writer = df
    if partition_by:
        # Sorting within tasks lets each task write its tables one after
        # another instead of keeping a file open per table.
        writer = df.sortWithinPartitions(partition_by)
    w = writer.write.mode("overwrite").option("maxRecordsPerFile", file_rows).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else df.sparkSession.read.parquet(path)


def run_all(tasks: Iterable[Callable[[], object]], parallel: int = PARALLEL_WRITES) -> list[object]:
    """Run independent Spark jobs from a few driver threads, keeping their order."""
    tasks = list(tasks)
    if len(tasks) <= 1 or parallel <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(lambda t: t(), tasks))


def point_table(spark: SparkSession, table: str, path: str, schema: StructType | None = None) -> None:
    """Let a table of the catalogue read the files under ``path``, with the columns that they have now.

    A table that owns its files is never replaced, since they would be deleted with it.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} owns its files, so it is not replaced")
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source="parquet", schema=schema)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a path, from the file system's metadata."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    jvm = spark.sparkContext._jvm
    old, new = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, new_path))
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"cannot rename {path} to {new_path}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: n_rows and two order-free sums of row hashes, a cheap bag signature."""
    cols = [F.col(c) for c in df.columns]
    h1 = F.xxhash64(*cols)
    h2 = F.hash(*cols).cast("bigint")
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(h1.cast("decimal(38,0)")).alias("h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("h2"),
    )


def unpivot_table(table: DataFrame, columns: dict[str, tuple[str, bool]]) -> DataFrame:
    """s, p, o from a stored table; ``columns`` maps a column to (predicate, holds arrays)."""
    parts = []
    for column, (predicate, is_array) in columns.items():
        value = F.explode(column) if is_array else F.col(column)
        parts.append(table.filter(F.col(column).isNotNull()).select("s", F.lit(predicate).alias("p"), value.alias("o")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
