"""Centroid clustering of embeddings in whole numbers, with a table of pivot distances.

Each vector's distances to a few fixed pivots are stored once. In every round, a
centroid's distances to the same pivots give a lower bound of its distance to
each vector (triangle inequality), and only centroids whose bound is within the
best distance found are compared exactly. All distances, sums and means are
whole numbers, so results don't depend on how rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.llm.staging import bound_batches, staged
from reconkit.llm.vectors import binary_matrix, binary_rows, complete_vectors

PIVOTS = 8
LARGEST = 1 << 26
"""Largest component, after scaling, whose squared distances fit into 64 bits."""
ROWS_AT_ONCE = 4096
_SLACK = 1e-3
"""More than the rounding error of any pivot distance."""


class Centroids(NamedTuple):
    components: np.ndarray
    to_pivots: np.ndarray


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return ((vectors - others) ** 2).sum(axis=1)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A column of distances for each pivot."""
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1).astype(np.float64))


def far_apart(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` of the vectors, each the farthest from those before it."""
    chosen = [0]
    nearest = squared_distances(vectors, vectors[0])
    while len(chosen) < n and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(vectors, vectors[chosen[-1]]))
    return vectors[chosen]


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones, the smallest number."""
    least = np.zeros((len(vectors), len(centroids.components)))
    for own, theirs in zip(to_pivots.T, centroids.to_pivots.T, strict=True):
        np.maximum(least, np.abs(own[:, None] - theirs) - _SLACK, out=least)
    number = least.argmin(axis=1)
    best = squared_distances(vectors, centroids.components[number])
    least **= 2
    for c, centre in enumerate(centroids.components):
        rows = np.flatnonzero((least[:, c] <= best) & (number != c))
        found = squared_distances(vectors[rows], centre)
        nearer = (found < best[rows]) | (found == best[rows]) & (c < number[rows])
        number[rows[nearer]], best[rows[nearer]] = c, found[nearer]
    return number, best


def _integers(size: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = complete_vectors(batch.column(1), size)
            scaled = np.floor(vectors * scale)
            fits = (np.abs(scaled) <= LARGEST).all(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[fits])), binary_rows(scaled[fits].astype(np.int32))],
                                             ["_key", "vector"])
    return run


def _with_pivots(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = binary_matrix(batch.column(1), np.int32).astype(np.int64).reshape(-1, pivots.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, binary_rows(pivot_distances(vectors, pivots))],
                                             ["_key", "vector", "to_pivots"])
    return run


def _assigned(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, vectors, centroid numbers and squared distances, a bounded number of rows at a time."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            vectors = binary_matrix(part.column("vector"), np.int32).astype(np.int64)
            yield part.column("_key"), vectors, *nearest_centroids(vectors, binary_matrix(part.column("to_pivots"), np.float64), centroids)


def _sums(centroids: Centroids):
    """Per centroid, the number of its vectors and the sum of each component, as numbered cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = centroids.components.shape
        total = np.zeros((k, size + 1), np.int64)
        for _, vectors, number, _ in _assigned(batches, centroids):
            for c in np.unique(number):
                total[c, 0] += (number == c).sum()
                total[c, 1:] += vectors[number == c].sum(axis=0)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])
    return run


def _assignments(centroids: Centroids):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, number, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([keys, pa.array(number, pa.int32()), pa.array(distance)], ["_key", "cluster", "distance"])
    return run


def cluster_vectors(embeddings: DataFrame, clusters: int, rounds: int, size: int = 64, scale: int = 256, seed: int = 2,
                    vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Cluster the rows of ``embeddings`` and return key, ``cluster`` (from 0), ``distance``,
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Components are scaled and rounded down to whole numbers. The ``clusters``
    vectors whose ``seed:key`` has the smallest SHA-256 are the first centroids;
    each of ``rounds`` rounds moves a centroid to the rounded-down mean of its
    vectors, and one without vectors stays. Distances are squared. Vectors that
    are null, have another number of components than ``size``, or hold null,
    non-finite or very large ones (above 2**26 when scaled) are left out. Fewer
    vectors than ``clusters`` give fewer centroids, an empty table no rows.
    Repeated rows each count; rows with a null key come last among the first
    centroids.
    """
    spark = embeddings.sparkSession
    bound_batches(spark)
    kind = embeddings.schema[key].dataType.simpleString()
    rows = embeddings.select(F.col(key).alias("_key"), F.col(vector).alias("_vector"))
    whole = rows.mapInArrow(_integers(size, scale), f"_key {kind}, vector binary")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_key").cast("string")).cast("binary"), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        columns = f"{key} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], columns)
    centres = np.stack([np.frombuffer(r["vector"], np.int32) for r in first]).astype(np.int64)
    pivots = far_apart(centres, PIVOTS)
    table = staged(whole.mapInArrow(_with_pivots(pivots), f"_key {kind}, vector binary, to_pivots binary"), "pivot-table")

    for _ in range(rounds):
        sums = table.mapInArrow(_sums(Centroids(centres, pivot_distances(centres, pivots))), "cell long, total long")
        total = np.zeros((len(centres), size + 1), np.int64)
        for r in sums.groupBy("cell").agg(F.sum("total").alias("total")).collect():
            total.flat[r["cell"]] = r["total"]
        filled = total[:, 0] > 0
        centres = centres.copy()
        centres[filled] = total[filled, 1:] // total[filled, :1]

    placed = staged(table.mapInArrow(_assignments(Centroids(centres, pivot_distances(centres, pivots))),
                                     f"_key {kind}, cluster int, distance long"), "assignments")
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = spark.createDataFrame(
        [(c, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest())
         for c, own in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster: small however many vectors there are.
    return placed.join(F.broadcast(described), "cluster").select(
        F.col("_key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
