"""Cluster embedding vectors around centroids, with a search that skips most distances.

Centroids are sorted by the mean of their components. A vector's search starts
at its own mean and moves outwards. With ``n`` components, ``n`` times a squared
distance is at least the squared difference of the sums plus the squared
difference of the deviations (times ``n``), so the search ends, or passes over a
centroid, without comparing components. What is left is compared in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.llm.staging import staged

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
# Larger components are left out, for their squared distances may not fit 64 bits.
LARGEST = 1 << 20
# Bounds are compared as floats; this margin outweighs their rounding.
SLACK = 1 - 1e-9


def _sums_and_spreads(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the components, and the deviation from their mean times the root of their number."""
    sums = vectors.sum(axis=1).astype(float)
    squares = (vectors.astype(float) ** 2).sum(axis=1)
    return sums, np.sqrt(np.maximum(vectors.shape[1] * squares - sums**2, 0))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one of equals, and the squared distance."""
    n, (k, width) = len(vectors), centroids.shape
    sums, spreads = _sums_and_spreads(centroids)
    order = np.argsort(sums, kind="stable")
    # A sum beyond all others at either end closes the scan on that side.
    line = np.concatenate(([-np.inf], sums[order], [np.inf]))
    own_sums, own_spreads = _sums_and_spreads(vectors)
    right = np.searchsorted(line, own_sums)
    left = right - 1
    best, cluster = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
    open_rows = np.arange(n)
    for _ in range(k):
        below, above = own_sums[open_rows] - line[left[open_rows]], line[right[open_rows]] - own_sums[open_rows]
        gap = np.minimum(below, above) ** 2
        near = gap * SLACK <= width * best[open_rows].astype(float)
        open_rows, gap, downwards = open_rows[near], gap[near], (below <= above)[near]
        at = np.where(downwards, left[open_rows], right[open_rows])
        left[open_rows] -= downwards
        right[open_rows] += ~downwards
        number = order[at - 1]
        bound = gap + (own_spreads[open_rows] - spreads[number]) ** 2
        close = bound * SLACK <= width * best[open_rows].astype(float)
        rows, number = open_rows[close], number[close]
        distance = ((vectors[rows] - centroids[number]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | (distance == best[rows]) & (number < cluster[rows])
        best[rows[better]], cluster[rows[better]] = distance[better], number[better]
    return cluster, best


def whole_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", width: int = DIMENSIONS) -> DataFrame:
    """(id, vector) of the usable rows, with components as whole numbers: 64 times their value, rounded down."""
    value = F.col(vector_col)
    usable = (F.size(value) == width) & F.forall(value, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return embeddings.filter(usable).select(
        F.col(id_col).alias("id"), F.transform(value, lambda x: F.floor(SCALE * x.cast("double")).cast("int")).alias("vector")
    )


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; equal ids by their components."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([r["vector"] for r in vectors.orderBy(key, "vector").limit(clusters).collect()], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    k, width = centroids.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, width + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"]).astype(np.int64)
                cluster, _ = nearest(rows, centroids)
                np.add.at(total, cluster, np.column_stack((rows, np.ones(len(rows), np.int64))))
        cluster, place = np.nonzero(total)
        yield pd.DataFrame({"cluster": cluster, "place": place, "total": total[cluster, place]})

    parts = vectors.select("vector").mapInPandas(add, "cluster int, place int, total long")
    sums = np.zeros((k, width + 1), np.int64)
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():  # at most k * (width + 1) rows
        sums[row["cluster"], row["place"]] = row["total"]
    used = sums[:, -1] > 0
    moved = centroids.copy()
    moved[used] = sums[used, :-1] // sums[used, -1:]
    return moved


def _assigned(vector: Column, centroids: np.ndarray) -> Column:
    def assign(vectors: pd.Series) -> pd.DataFrame:
        found = nearest(np.stack(vectors).astype(np.int64), centroids) if len(vectors) else ([], [])
        return pd.DataFrame({"cluster": found[0], "distance": found[1]}).astype("int64")

    return F.pandas_udf(assign, "cluster int, distance long")(vector)


def cluster_vectors(
    embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = DIMENSIONS, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per usable vector: id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Usable vectors have exactly ``width`` components, none of them null, infinite,
    not a number or beyond 2**20 in size; other rows are left out. ``distance`` is
    squared, and the inertias are its sums over the cluster and over all vectors.
    Repeated rows and missing ids count as vectors of their own. With fewer vectors
    than clusters each starts one. Other columns are ignored; an empty table gives
    an empty one.
    """
    vectors = staged(whole_vectors(embeddings, id_col, vector_col, width), "whole_vectors")
    centroids = first_centroids(vectors, clusters, seed).reshape(-1, width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)
    found = staged(vectors.select("id", _assigned(F.col("vector"), centroids).alias("a")).select("id", "a.*"), "assigned_vectors")
    sums = {r["cluster"]: r["n"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = found.sparkSession.createDataFrame(
        [(c, total, sum(sums.values()), names[c]) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every embedding into one of sixteen clusters."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
