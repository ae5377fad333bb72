"""Rewrite a large table in blocks that filters on either of two columns can skip.

A sort by one column helps filters on that column only. Here rows are dealt into slabs by
the first column and each slab into blocks by the second, about as many of one as of the
other, so that a value of either column lies in few blocks. Both steps split a value that
holds many rows. Each block is a Parquet file whose statistics tell what it can hold.
"""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Some more than the least number wanted, as sampled limits can leave a block empty.
LEAST_BLOCKS = 72
ROWS_PER_BLOCK = 8_000_000


def write_clustered(rows: DataFrame, path: str, first: str, second: str, blocks: int | None = None) -> None:
    """Write ``rows``, repeats included, to ``path`` in ``blocks`` files clustered by two columns.

    By default a file has about ``ROWS_PER_BLOCK`` rows, in ``LEAST_BLOCKS`` files or more.
    Nulls come first in either order. ``rows`` come from stored files without a shuffle, so
    that a task that runs again deals them alike.
    """
    if blocks is None:
        blocks = max(LEAST_BLOCKS, ceil(rows.count() / ROWS_PER_BLOCK))
    # The place of a row in the input parts equal rows.
    placed = rows.withColumn("__place", F.monotonically_increasing_id())
    slabs = placed.repartitionByRange(isqrt(blocks), first, second, "__place").withColumn("__slab", F.spark_partition_id())
    dealt = slabs.repartitionByRange(blocks, "__slab", second, first, "__place").sortWithinPartitions(second, first)
    dealt.drop("__place", "__slab").write.option("maxRecordsPerFile", 0).parquet(path)


def block_list(spark: SparkSession, path: str, first: str, second: str) -> DataFrame:
    """The blocks of a clustered table: number, rows, and the least and greatest value of both columns."""
    limits = [f(c).alias(f"{name}_{c}") for c in (first, second) for name, f in (("min", F.min), ("max", F.max))]
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("row_count"), *limits)
    # One row for each file, so a single window over them stays small.
    number = (F.row_number().over(Window.orderBy("file")) - 1).cast("bigint")
    return files.withColumn("block", number).select("block", *[c for c in files.columns if c != "file"])
