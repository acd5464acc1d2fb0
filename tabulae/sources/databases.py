"""Named databases kept in a folder, which any later session can open by its location alone.

``location/<database>/v<k>`` holds a complete copy of the database: one folder of
Parquet files for each table and a ``columns`` table that describes them. The
``columns`` table is written last, and the highest version that has it is the
database. So a database is replaced as a whole, readers of the version before are
not disturbed, and a stopped publication leaves nothing visible.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.sources import storage

COLUMNS = "table_name string, position int, column_name string, predicate string, column_type string"
# table name, then (column, predicate or None) for each of its columns
Description = Mapping[str, Sequence[tuple[str, str | None]]]


def _latest(spark: SparkSession, folder: str) -> int:
    version = 0
    while storage.path_exists(spark, f"{folder}/v{version + 1}/columns/_SUCCESS"):
        version += 1
    return version


def publish(tables: Mapping[str, DataFrame], described: Description, location: str, database: str) -> None:
    """Store tables as a database with rows of its own, in place of the one of that name."""
    spark = next(iter(tables.values())).sparkSession if tables else SparkSession.active()
    folder = f"{location}/{database}"
    target = f"{folder}/v{_latest(spark, folder) + 1}"
    storage.run_all([lambda name=name: tables[name].write.mode("overwrite").parquet(f"{target}/tables/{name.lower()}") for name in tables])
    rows = [
        (name.lower(), i, column, predicate, tables[name].schema[column].dataType.simpleString())
        for name, columns in described.items()
        for i, (column, predicate) in enumerate(columns)
    ]
    spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("overwrite").parquet(f"{target}/columns")


def columns(spark: SparkSession, location: str, database: str) -> DataFrame:
    """table_name, position, column_name, predicate, column_type of the stored database."""
    folder = f"{location}/{database}"
    version = _latest(spark, folder)
    if not version:
        raise LookupError(f"no database {database} in {location}")
    return spark.read.schema(COLUMNS).parquet(f"{folder}/v{version}/columns")


def load(spark: SparkSession, location: str, database: str) -> tuple[dict[str, DataFrame], Description]:
    """The tables of a stored database by name, and their description."""
    version = f"{location}/{database}/v{_latest(spark, f'{location}/{database}')}"
    described: dict[str, list[tuple[str, str | None]]] = {}
    types: dict[str, list[str]] = {}
    for r in columns(spark, location, database).orderBy("table_name", "position").collect():
        described.setdefault(r["table_name"], []).append((r["column_name"], r["predicate"]))
        types.setdefault(r["table_name"], []).append(f"`{r['column_name']}` {r['column_type']}")
    return {t: spark.read.schema(", ".join(types[t])).parquet(f"{version}/tables/{t}") for t in described}, described


def open_database(spark: SparkSession, location: str, database: str) -> list[str]:
    """Make a stored database's tables known to SQL as ``database.table``; returns their names.

    The session's catalogue only points at the stored files. Opening a database
    again takes up its latest version, with the columns it has now. Tables that own
    their files stay; one in the way of a table of the database is an error.
    """
    tables, _ = load(spark, location, database)
    version = f"{location}/{database}/v{_latest(spark, f'{location}/{database}')}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}/{database}/catalog'")
    for stale in spark.catalog.listTables(database):
        if stale.tableType == "EXTERNAL" and stale.name not in tables:
            spark.sql(f"DROP TABLE `{database}`.`{stale.name}`")
    for name, table in tables.items():
        storage.point_table(spark, f"`{database}`.`{name}`", f"{version}/tables/{name}", table.schema)
    return sorted(tables)


def export(spark: SparkSession, location: str, database: str, folder: str) -> None:
    """Copy a database with its description to a folder that can be moved and restored elsewhere."""
    publish(*load(spark, location, database), folder, database)


def restore(spark: SparkSession, folder: str, database: str, location: str, name: str) -> None:
    """Store an exported database under another name; the export may be removed afterwards."""
    publish(*load(spark, folder, database), location, name)


def value_counts(spark: SparkSession, location: str, databases: Sequence[str]) -> DataFrame:
    """database, table_name, column_name, predicate, column_type, n_values as SQL reads them after opening."""
    schema = "database string, table_name string, column_name string, n_values bigint"
    counts, described = [spark.createDataFrame([], schema)], []
    for database in databases:
        for name in open_database(spark, location, database):
            table = spark.table(f"`{database}`.`{name}`")
            filled = table.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(table.columns)])
            pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_values")) for i, c in enumerate(table.columns)])
            counts.append(filled.select(F.lit(database).alias("database"), F.lit(name).alias("table_name"), F.inline(pairs)))
        described.append(columns(spark, location, database).drop("position").withColumn("database", F.lit(database)))
    found = reduce(DataFrame.unionByName, counts)
    return reduce(DataFrame.unionByName, described).join(found, ["database", "table_name", "column_name"]).select(
        "database", "table_name", "column_name", "predicate", "column_type", "n_values"
    )
