"""Percentiles of statement durations from daily summaries that are stored once and combined.

A summary is a quantile sketch of a warehouse's durations on one day. Sketches merge, so any
span of days is answered without reading its statements again, and a new day adds its own.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.columns import utc_date

#: Size of a sketch. A rank read from merged ones is off by about 0.15% of the statements.
SKETCH_SIZE = 4096
SUMMARY = "warehouse_id string, statements bigint, durations binary, day date"


def daily_summaries(history: DataFrame) -> DataFrame:
    """For each warehouse and day the number of statements and a sketch of their durations."""
    rows = history.select(
        F.col("compute.warehouse_id").alias("warehouse_id"), utc_date(F.col("start_time")).alias("day"), "total_duration_ms"
    ).where("warehouse_id IS NOT NULL AND total_duration_ms IS NOT NULL AND day IS NOT NULL")
    return rows.groupBy("warehouse_id", "day").agg(
        F.count(F.lit(1)).alias("statements"),
        F.kll_sketch_agg_bigint("total_duration_ms", SKETCH_SIZE).alias("durations"),
    )


def store_days(history: DataFrame, path: str) -> None:
    """Store the summaries of the days in ``history``; those of other days stay as they are.

    ``history`` holds whole days, so a day that is sent again replaces its summaries.
    """
    days = daily_summaries(history).select("warehouse_id", "statements", "durations", "day").repartition("day")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; none if no day has been stored."""
    try:
        return spark.read.schema(SUMMARY).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARY)


def latency_trend(summaries: DataFrame, days: int = 7, percentile: float = 0.95) -> DataFrame:
    """Per warehouse and day with statements: their number and p95 (seconds) over the trailing ``days``."""
    reported = summaries.select("warehouse_id", "day")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = summaries.withColumn("ahead", ahead).withColumn("day", F.date_add("day", F.col("ahead")))
    merged = spread.join(reported, ["warehouse_id", "day"], "left_semi").groupBy("warehouse_id", "day").agg(
        F.sum("statements").alias(f"statements_{days}d"), F.kll_merge_agg_bigint("durations", SKETCH_SIZE).alias("durations")
    )
    value = F.kll_sketch_get_quantile_bigint("durations", F.lit(percentile))
    seconds = F.round(value.cast("decimal(20,0)") / 1000, 2).cast("double")
    return merged.select("warehouse_id", "day", f"statements_{days}d", seconds.alias(f"p{round(percentile * 100)}_s"))
