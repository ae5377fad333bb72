"""Rows that landed more than once, and what they add to the daily scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.columns import as_decimal
from gridlake.operators import quality

#: Columns that tell how a row landed, not what it says.
LANDING_COLUMNS = {"ingest_ts", "source_system", "batch_id", "_source_file", "_source_modified_at"}


def counted_once(bronze: DataFrame, feed: str) -> DataFrame:
    """The valid rows of a feed with one row for each set of copies, and their number (``copies``).

    Copies are equal in everything but how they landed. Rows with the same id and other
    values aren't copies and all stay.
    """
    rows = quality.validated(bronze, feed)
    return rows.groupBy(*[c for c in rows.columns if c not in LANDING_COLUMNS]).agg(F.count(F.lit(1)).alias("copies"))


def repeat_audit(landed: DataFrame, corrected: DataFrame, readings_once: DataFrame) -> DataFrame:
    """The landed scorecard beside the one with every reading and outage counted once.

    Regions and dates may be null and match each other then.
    """
    repeats = readings_once.groupBy("reading_date", "service_region").agg(F.sum(F.col("copies") - 1).alias("repeated_readings"))
    a, b, r = landed.alias("a"), corrected.alias("b"), repeats.alias("r")
    same = lambda x, y: F.col(x).eqNullSafe(F.col(y))
    rows = a.join(b, same("a.metric_date", "b.metric_date") & same("a.service_region", "b.service_region"))
    rows = rows.join(r, same("a.metric_date", "r.reading_date") & same("a.service_region", "r.service_region"))
    cost = lambda side: F.col(f"{side}.restoration_cost_usd") + F.col(f"{side}.lost_revenue_usd")
    return rows.select(
        "a.metric_date",
        "a.service_region",
        "repeated_readings",
        (F.col("a.outage_count") - F.col("b.outage_count")).alias("repeated_outages"),
        (F.col("a.customer_minutes_interrupted") - F.col("b.customer_minutes_interrupted")).alias("overstated_minutes"),
        as_decimal(cost("a") - cost("b"), 17, 2).alias("overstated_cost_usd"),
        "a.reliability_score",
        F.col("b.reliability_score").alias("corrected_reliability_score"),
    )
