"""Small helpers of the corpus operators on DataFrames: free column names, written steps."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.session import shared_root

#: Size of the key filter: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def run_folder(spark: SparkSession, step: str) -> str:
    """A new folder for files of one run, below the folder that all executors share."""
    return f"{shared_root(spark)}/corpus/{step}-{uuid.uuid4().hex}"


def written(df: DataFrame, step: str) -> DataFrame:
    """``df`` computed once, stored as a table in the shared folder and read back."""
    path = run_folder(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_large(df: DataFrame, step: str) -> DataFrame:
    """Like ``written``, for tables that grow with the corpus: joins with them sort and merge.

    Spark judges a stored table by the size of its files and would send small ones to every
    task through the driver, where packed ids, exploded or repeated rows take many times that room.
    """
    return written(df, step).hint("merge")


def spread_join(many: DataFrame, one: DataFrame, keys: list[str], by: Column, how: str = "inner", parts: int = 32) -> DataFrame:
    """Join many rows of a key with its one row in ``one``, the key's rows dealt over ``parts`` tasks.

    ``by`` tells the rows of a key apart. A key may hold a large share of all rows; its row
    in ``one`` is repeated for each part, so ``one`` should only have the keys that matter.
    """
    part = free_name(many, "part")
    many = many.withColumn(part, F.pmod(F.xxhash64(by), F.lit(parts)))
    one = one.withColumn(part, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return many.join(one, [*keys, part], how).drop(part)


def likely_rows(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and few others, without a shuffle of ``rows``.

    One bit per key is set in a filter of fixed size, which every task gets; a join on the
    key is to follow. Once there are more keys than bits, most rows pass.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    part, bits, at = free_name(rows, "part"), free_name(rows, "bits"), F.bitmap_bit_position(place)
    marks = keys.groupBy(F.bitmap_bucket_number(place).alias(part)).agg(F.bitmap_construct_agg(at).alias(bits))
    # As an array of longs, each of 8 bytes, the first one highest, a bit is found without decoding text.
    as_long = lambda k: F.conv(F.hex(F.substr(bits, k * 8 + 1, F.lit(8))), 16, -10).cast("long")
    marks = marks.withColumn(bits, F.transform(F.sequence(F.lit(0), F.floor((F.octet_length(bits) - 1) / 8).cast("int")), as_long))
    found = rows.withColumn(part, F.bitmap_bucket_number(place)).join(F.broadcast(marks), part)
    word = F.element_at(bits, F.shiftright(at, 6).cast("int") + 1)
    return found.where(F.getbit(word, (56 - F.shiftright(at, 3) % 8 * 8 + at % 8).cast("int")) == 1).select(*rows.columns)
