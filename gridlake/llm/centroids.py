"""Cluster vectors around centroids, with most distances ruled out by Ptolemy's inequality.

For any four points v, c, p, q of Euclidean space, d(v,c) d(p,q) >= |d(v,p) d(c,q) - d(v,q) d(c,p)|.
The first centroids serve as pivots p, q. The distance of every vector to every pivot is
computed once and stored, so in each round a few products bound the distance to a centroid
from below. Only centroids whose bound doesn't exceed the least distance found are measured,
exactly, in whole numbers. Bounds are rounded down, so none is ever ruled out wrongly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import written
from gridlake.llm.vectors import matrix, summed, whole_vectors

#: Scaled entries up to here have squared distances that fit a long.
MOST = 1 << 27
PIVOTS = 8
#: Relative error that rounding may add to a bound, by a wide margin.
ROUNDING = 1e-12


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The distance of each row of ``x`` to each row of ``y``."""
    return np.stack([np.sqrt(((x - row) ** 2).sum(axis=1).astype(float)) for row in y], axis=1)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Bounds of the distance of each vector to each centroid, from the vectors' distances to the pivots.

    Each centroid takes the pivot nearest to it and all pairs that this one forms.
    """
    apart, out = _distances(pivots, pivots), np.zeros((len(to_pivots), len(centroids)))
    for c, there in enumerate(_distances(centroids, pivots)):
        p = int(there.argmin())
        for q in np.flatnonzero(apart[p]):
            one, other = to_pivots[:, p] * there[q], to_pivots[:, q] * there[p]
            bound = (np.abs(one - other) - ROUNDING * (one + other)) / apart[p, q]
            np.maximum(out[:, c], bound * (1 - ROUNDING), out=out[:, c])
    return out


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one if equal, and the squared distance."""
    bound = lower_bounds(to_pivots, centroids, pivots)
    cluster = bound.argmin(axis=1)
    least = ((x - centroids[cluster]) ** 2).sum(axis=1)
    first = cluster.copy()
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, c] ** 2 * (1 - ROUNDING) <= least) & (first != c))
        found = ((x[rows] - centroid) ** 2).sum(axis=1)
        closer = (found < least[rows]) | (found == least[rows]) & (c < cluster[rows])
        cluster[rows[closer]], least[rows[closer]] = c, found[closer]
    return cluster, least


def clusters(table: DataFrame, key: str = "vec_id", column: str = "embedding", size: int = 64, count: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """One row per vector: key, cluster, distance (squared), cluster_inertia, inertia, centroid.

    Entries become floor(1024 * c). Vectors that are null, of another ``size`` or with null or
    non-finite entries are left out; without vectors the result is empty. The first centroids
    are the vectors with the least SHA-256 of ``seed:key``, null keys last; with fewer than
    ``count`` vectors there are as many centroids. Each of ``rounds`` moves every centroid to
    the mean of its vectors, rounded down; a centroid without vectors stays. The inertia is
    the sum of distances, of a cluster and of all, null beyond the range of a long. Scaled
    entries beyond ``MOST`` count as ``MOST``. Other columns are ignored.
    """
    vectors = whole_vectors(table.select(F.col(key).alias("id"), F.col(column).alias("x")).where(F.size("x") == size), "x", MOST)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "x").limit(count).collect()
    centroids = pivots = np.array([r.x for r in first], np.int64).reshape(-1, size)
    pivots = pivots[:PIVOTS]

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("to_pivots", pa.array(list(_distances(matrix(batch.column(1)), pivots))))

    kind = vectors.schema["id"].dataType.simpleString()
    vectors = written(vectors.mapInArrow(measured, f"id {kind}, x array<long>, to_pivots array<double>"), "vectors")

    def totals(centroids: np.ndarray) -> np.ndarray:
        """For each centroid the number of its vectors, their distances' sum and the sums of their entries."""
        def of_batch(batch: pa.RecordBatch) -> np.ndarray:
            x = matrix(batch.column(1))
            cluster, distance = nearest(x, matrix(batch.column(2)), centroids, pivots)
            rows = [cluster == c for c in range(len(centroids))]
            return np.array([[r.sum(), distance[r].sum(), *x[r].sum(axis=0)] for r in rows])

        return np.array(summed(vectors, of_batch), object).reshape(len(centroids), -1)

    for _ in range(rounds if len(centroids) else 0):
        found = totals(centroids)
        centroids = np.array([[s // n for s in sums] if n else list(old) for old, (n, _, *sums) in zip(centroids, found)], np.int64)

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(matrix(batch.column(1)), matrix(batch.column(2)), centroids, pivots)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    inertia = [r[1] for r in totals(centroids)] if len(centroids) else []
    in_range = lambda value: value if value < 1 << 63 else None
    about = [(c, in_range(inertia[c]), in_range(sum(inertia)), centroid.tolist()) for c, centroid in enumerate(centroids)]
    about = table.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    found = vectors.mapInArrow(assigned, f"id {kind}, cluster int, distance long").join(F.broadcast(about), "cluster")
    return found.select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
