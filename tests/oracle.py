"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "tabulae" / "plans" / "sql"
TABLES = ("nt_lines", "nt_deliveries", "namespaces", "bgp_queries", "shop_lines")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    rows = rel.fetchall()
    con.close()
    return cols, Counter(tuple(normalise(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(normalise(v) for v in r) for r in df.collect())


def compare(df, data_dir: str, sql: str) -> str | None:
    """None when the bags agree; else a short description of the difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        only_s = list((s_rows - d_rows).items())[:3]
        only_d = list((d_rows - s_rows).items())[:3]
        return f"{sum(s_rows.values())} vs {sum(d_rows.values())} rows; spark only {only_s}; duckdb only {only_d}"
    return None
