"""Builders for small graphs used across tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def triples_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "s string, p string, o string")


def lines_frame(spark: SparkSession, lines, delivery_id: int = 1) -> DataFrame:
    rows = [(delivery_id, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "delivery_id bigint, line_no bigint, line string")


def histogram_triples(spec: str, iri=lambda p: f"<{p}>"):
    """Triples for a histogram such as 'a b ×10; z ×2': ten subjects with a and b, two with z."""
    rows = []
    n = 0
    for part in spec.split(";"):
        props, count = part.strip().split("×")
        for _ in range(int(count)):
            n += 1
            for p in props.split():
                rows.append((f"<http://subject.example/{n}>", iri(p), "<http://value.example/v>"))
    return rows


def layout_text(layout: DataFrame, strip=lambda p: p.strip("<>")) -> str:
    rows = layout.orderBy("position").collect()
    return "; ".join(f"{r['origin']}:{' '.join(strip(p) for p in r['props'])}" for r in rows)
