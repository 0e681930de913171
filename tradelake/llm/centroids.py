"""Exact k-means over integer vectors, with most distances ruled out in rotated coordinates.

Vectors are rotated onto the principal axes of all of them. A few leading coordinates and the
norm of the rest are stored: the distance of the leading coordinates plus the squared
difference of the norms is never more than the true distance. Only centroids that this bound
cannot rule out are measured, in whole numbers, so the result is that of measuring them all.

Components are multiplied by ``scale`` and rounded down. Vectors of another length, or with a
component that is null, not finite or beyond 2**27 after scaling (squares would leave 64 bits),
are left out. Fewer vectors than clusters give one centroid each; an empty table none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import stored

LARGEST = 1 << 27
LEADING = 16


def usable(vectors: DataFrame, column: str, dims: int, scale: int) -> DataFrame:
    """Rows whose vector can be measured."""
    bound = F.lit(float(LARGEST))
    fits = F.forall(column, lambda x: F.coalesce(F.abs(F.floor(x.cast("double") * scale)) <= bound, F.lit(False)))
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= bound))
    # The size first: it also guards the tests of the components against other rows.
    return vectors.where(F.when(F.size(column) == dims, F.when(finite, fits)))


def principal_axes(vectors: DataFrame, column: str, dims: int) -> np.ndarray:
    """The axes of all vectors, that of the largest variance first. Any rotation gives right results."""
    doubles = vectors.select(array_to_vector(F.col(column).cast("array<double>")).alias("v"))
    if len(doubles.take(2)) < 2:
        return np.eye(dims)
    return PCA(k=dims, inputCol="v", outputCol="rotated").fit(doubles).pc.toArray()


@dataclass
class Centroids:
    """Whole-number centroids and what the bound needs of them."""

    exact: list[list[int]]
    axes: np.ndarray

    def nearest(self, vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector (the first of equally near ones) and its distance."""
        exact = np.array(self.exact, dtype=np.int64)
        own_leading, own_rest = rotate(exact, self.axes, leading.shape[1])
        squares, own_squares = (leading**2).sum(1) + rest**2, (own_leading**2).sum(1) + own_rest**2
        bound = squares[:, None] + own_squares - 2 * (leading @ own_leading.T + np.outer(rest, own_rest))
        # Far more than the rounding errors of the bound.
        bound -= 1e-9 * (squares[:, None] + own_squares) + 1e-6
        cluster = bound.argmin(1)
        distance = ((vectors - exact[cluster]) ** 2).sum(1)
        for j in range(len(exact)):
            near = np.flatnonzero((bound[:, j] <= distance) & (cluster != j))
            measured = ((vectors[near] - exact[j]) ** 2).sum(1)
            better = (measured < distance[near]) | ((measured == distance[near]) & (j < cluster[near]))
            cluster[near[better]], distance[near[better]] = j, measured[better]
        return cluster, distance


def rotate(vectors: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates of the rotated vectors, and the norm of the others."""
    rotated = vectors @ axes
    return rotated[:, :leading], np.sqrt((rotated[:, leading:] ** 2).sum(1))


def _rows(column: pa.Array, kind, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), width)


def _binary_rows(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def prepare(
    vectors: DataFrame, key: str, column: str, dims: int, scale: int, leading: int
) -> tuple[DataFrame, np.ndarray]:
    """Stored whole-number vectors with their leading coordinates and residual norm, and the axes."""
    kept = usable(vectors.select(F.col(key).alias("key"), F.col(column).alias("vector")), "vector", dims, scale)
    axes = principal_axes(kept, "vector", dims)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, column = batch.columns
            values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
            whole = np.floor(values * scale).astype(np.int32)
            near, rest = rotate(whole.astype(np.float64), axes, leading)
            yield pa.RecordBatch.from_arrays(
                [keys, _binary_rows(whole), _binary_rows(near), pa.array(rest)], ["key", "whole", "leading", "rest"]
            )

    kind = kept.schema["key"].dataType.simpleString()
    return stored(kept.mapInArrow(rows, f"key {kind}, whole binary, leading binary, rest double"), "vectors"), axes


def _assigned(batches: Iterator[pa.RecordBatch], centroids: Centroids, leading: int):
    for batch in batches:
        keys, whole, near, rest = batch.columns
        vectors = _rows(whole, np.int32, len(centroids.axes)).astype(np.int64)
        yield keys, vectors, *centroids.nearest(vectors, _rows(near, np.float64, leading), rest.to_numpy())


def moved(prepared: DataFrame, centroids: Centroids, leading: int) -> list[list[int]]:
    """Every centroid replaced by the mean of its vectors, rounded down; empty ones stay.

    Tasks add up their own vectors, so one row per task, cluster and component is shuffled.
    """
    dims = len(centroids.axes)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids.exact), dims), dtype=np.int64)
        count = np.zeros(len(total), dtype=np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids, leading):
            np.add.at(count, cluster, 1)
            for j in np.unique(cluster):
                total[j] += vectors[cluster == j].sum(0)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"],
        )

    exact = "decimal(38,0)"
    parts = prepared.mapInArrow(sums, "cluster long, n long, sums array<long>")
    by_component = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
    totals = by_component.groupBy("cluster", "place").agg(
        F.sum(F.col("part").cast(exact)).alias("total"), F.sum(F.col("n").cast(exact)).alias("n")
    )
    result = [list(c) for c in centroids.exact]
    for row in totals.collect():  # clusters times components
        result[row.cluster][row.place] = int(row.total) // int(row.n)
    return result


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    key: str = "vec_id",
    column: str = "embedding",
    dims: int = 64,
    scale: int = 1024,
    seed: int = 3,
    leading: int = LEADING,
) -> tuple[DataFrame, list[list[int]]]:
    """``key``, ``cluster`` and squared ``distance`` of every usable vector, and the centroids.

    The first centroids are the vectors whose keys have the smallest SHA-256 together with
    ``seed``. Rounds end early once no centroid moves.
    """
    prepared, axes = prepare(vectors, key, column, dims, scale, min(leading, dims))
    leading = min(leading, dims)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = prepared.orderBy(draw, "whole").select("whole").limit(clusters).collect()
    centroids = Centroids([np.frombuffer(row.whole, np.int32).tolist() for row in first], axes)
    for _ in range(rounds if first else 0):
        now = moved(prepared, centroids, leading)
        if now == centroids.exact:
            break
        centroids = Centroids(now, axes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, cluster, distance in _assigned(batches, centroids, leading):
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"]
            )

    kind = prepared.schema["key"].dataType.simpleString()
    found = prepared.mapInArrow(assign, f"key {kind}, cluster int, distance long")
    return stored(found, "clusters").withColumnRenamed("key", key), centroids.exact
