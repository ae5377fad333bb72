"""Vectors of a table as whole numbers, and sums over all of them computed in blocks.

Vectors are scaled to whole numbers so that sums are exact: results don't depend on how
the rows are partitioned or on the order in which tasks end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024


def whole_vectors(table: DataFrame, column: str, most: int) -> DataFrame:
    """``table`` with each entry c of ``column`` as floor(1024 * c), a long.

    Rows without a vector and those with null, infinite or NaN entries are left out.
    Results beyond ``most`` on either side of zero count as ``most``.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) != F.lit(float("inf")))
    scaled = lambda c: F.floor(F.greatest(F.lit(-float(most)), F.least(F.lit(float(most)), c.cast("double") * SCALE)))
    return table.where(F.col(column).isNotNull() & F.forall(column, finite)).withColumn(column, F.transform(column, scaled))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row for each of ``vectors``, which have equal lengths."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(rows: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray], kind: str = "long") -> list:
    """The sum of the flat arrays that ``of_batch`` gives for the batches of ``rows``; empty without rows.

    The arrays must have the same length for every batch. Tasks add up their own arrays
    before the shuffle, and only the total reaches the driver. Sums of ``long`` arrays are exact.
    """
    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([of_batch(batch).ravel()])], ["part"])

    entry = F.col("col").cast("decimal(38,0)") if kind == "long" else F.col("col")
    total = rows.mapInArrow(parts, f"part array<{kind}>").select(F.posexplode("part")).groupBy("pos").agg(F.sum(entry).alias("total"))
    return [int(r.total) if kind == "long" else r.total for r in sorted(total.collect())]
