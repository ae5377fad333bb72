"""Whiten vectors: project them on their principal components, each scaled to variance 1.

The covariance is factored by a Cholesky decomposition that always takes the largest
variance left. Plane rotations then make the factor's columns orthogonal: their squared
norms are the eigenvalues and the normalised columns the components, to the precision of
the factor, which is better than that of methods that work on the covariance itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.vectors import matrix, summed, whole_vectors

#: Scaled entries up to here have products that can be summed exactly over a batch.
MOST = 1 << 23
OFFSET = 100_000
#: Variances below this share of the largest one are rounding errors.
NO_VARIANCE = 1e-14


def cholesky_factor(covariance: np.ndarray) -> np.ndarray:
    """L with L L' = ``covariance``; each column takes the row with the largest variance left."""
    left, columns = covariance.diagonal().copy(), []
    smallest = NO_VARIANCE * left.max(initial=0)
    while left.max(initial=0) > smallest:
        p = int(left.argmax())
        column = covariance[:, p] - sum(c * c[p] for c in columns)
        column = np.where(left > 0, column / np.sqrt(left[p]), 0)
        columns.append(column)
        left = np.where(left > 0, np.maximum(left - column**2, 0), 0)
        left[p] = 0
    return np.stack(columns, axis=1) if columns else np.empty((len(covariance), 0))


def principal_components(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of L L' in falling order and their unit eigenvectors, as columns, by rotating L's columns."""
    columns, turned = factor.T.copy(), True
    while turned:
        turned = False
        for i in range(len(columns)):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) > 1e-15 * len(a) * np.sqrt(aa * bb):
                    turned = True
                    slope = (bb - aa) / (2 * ab)
                    tan = (1 if slope >= 0 else -1) / (abs(slope) + np.hypot(1, slope))
                    cos = 1 / np.hypot(1, tan)
                    columns[i], columns[j] = cos * (a - tan * b), cos * (b + tan * a)
    values = (columns**2).sum(axis=1)
    order = np.argsort(-values, kind="stable")
    return values[order], (columns[order] / np.sqrt(values[order])[:, None]).T


def whitened(table: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 8) -> DataFrame:
    """One row per vector and component: key, component, n, deviation, whitened, explained, identity_error.

    Entries c become x = floor(1024 * c) + 100000. All vectors count for the fit, ``n`` of them,
    but null ones and those with null or non-finite entries, which are left out, as are vectors
    of another length than most have. ``deviation`` is the exact sum of (n x - sum of all x)^2
    over a vector's entries, null beyond the range of a long. ``explained`` is the component's
    share of the variance, ``identity_error`` the largest difference of the covariance of all
    whitened vectors from the identity. Directions without variance are no components, so equal
    vectors give no rows. Entries of more than 8,192 in size count as 8,192. Other columns are ignored.

    The covariance, of the vectors' length squared, is factored on the driver.
    """
    vectors = whole_vectors(table.select(F.col(key).alias("id"), F.col(column).alias("x")), "x", MOST)
    kind = vectors.schema["id"].dataType.simpleString()
    shape = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usual = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not usual or not usual["size"]:
        return table.sparkSession.createDataFrame([], shape)
    size, n = usual
    vectors = vectors.where(F.size("x") == size).withColumn("x", F.transform("x", lambda x: x + OFFSET))
    sums = summed(vectors, lambda batch: matrix(batch.column(1)).sum(axis=0))
    # Distances from the whole number next to the mean are small and exact; ``rest`` is n times what the mean lacks.
    middle = np.array([s // n for s in sums])
    rest = [s % n for s in sums]

    def centred_products(batch: pa.RecordBatch) -> np.ndarray:
        near = matrix(batch.column(1)) - middle
        return near.T @ near

    products = np.array(summed(vectors, centred_products), object).reshape(size, size)
    scatter = n * products - np.outer(np.array(rest, object), np.array(rest, object))
    values, directions = principal_components(cholesky_factor((scatter / n**2).astype(float)))
    values, directions = values[:components], directions[:, :components]
    explained = [float(v) for v in values / float(sum(scatter.diagonal()) / n**2)]
    offset = np.array([r / n for r in rest])

    def projected(batch: pa.RecordBatch) -> np.ndarray:
        return (matrix(batch.column(1)) - middle - offset) @ directions / np.sqrt(values)

    def covariance(batch: pa.RecordBatch) -> np.ndarray:
        found = projected(batch)
        return found.T @ found / n

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = (matrix(batch.column(1)) - middle).astype(object)
                deviation = ((n * near - np.array(rest, object)) ** 2).sum(axis=1)
                deviation = pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.array(list(projected(batch)))], ["id", "deviation", "found"])

    if not len(values):
        return table.sparkSession.createDataFrame([], shape)
    error = np.abs(np.reshape(summed(vectors, covariance, "double"), (len(values), -1)) - np.eye(len(values))).max()
    found = vectors.mapInArrow(project, f"id {kind}, deviation long, found array<double>").select("id", "deviation", F.posexplode("found"))
    return found.select(
        F.col("id").alias(key), (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", F.col("col").alias("whitened"),
        F.element_at(F.array(*map(F.lit, explained)), F.col("pos") + 1).alias("explained"), F.lit(float(error)).alias("identity_error"))
