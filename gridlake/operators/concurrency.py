"""Reports on things that run at the same time or follow each other.

Customers without power at one moment, overloads ahead of outages, capacity in force at
each reading, and the cost of a warehouse shared by the statements that ran on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.feeds import FEEDS
from gridlake.functions.periods import DAY, HOUR, in_force, split
from gridlake.operators.operations import price_at_start
from gridlake.operators.quality import utilization_pct

#: Columns that tell how an outage landed, not what it says.
OUTAGE_LANDING = ("batch_id", "_source_file")
#: Before the first reading of any meter.
ALWAYS = "0001-01-01 00:00:00"


def outages_once(outages: DataFrame) -> DataFrame:
    """Validated outages with a start, those that landed several times counted once."""
    return outages.where("outage_start IS NOT NULL").drop(*OUTAGE_LANDING).distinct()


def _after(at: Column, micros: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(at) + micros)


def customers_out_peak(outages: DataFrame) -> DataFrame:
    """Per day and region the most customers without power at one moment, and the first such moment.

    Outages are cut at midnight, so each day of a region is counted on its own. Changes at
    the same moment are added up before the running total is taken; an outage that ends
    when another starts doesn't overlap with it.
    """
    running = outages_once(outages).select(
        "service_region", "customers_affected", F.col("outage_start").alias("start"),
        _after(F.col("outage_start"), F.col("duration_minutes").cast("bigint") * 60_000_000).alias("end"),
    )
    def change(at: str, sign: int) -> Column:
        customers = F.col("customers_affected").cast("bigint") * sign
        return F.struct(F.col(at).alias("moment"), customers.alias("customers"), F.lit(sign).alias("outages"))

    parts = split(running, "start", "end", DAY, "day")
    changes = parts.select("day", "service_region", F.inline(F.array(change("start", 1), change("end", -1))))
    day = ["day", "service_region"]
    changes = changes.groupBy(*day, "moment").agg(F.sum("customers").alias("customers"), F.sum("outages").alias("outages"))
    so_far = Window.partitionBy(*day).orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(*day, "moment", *[F.sum(c).over(so_far).alias(c) for c in ("customers", "outages")])
    peak = F.max(F.struct("customers", (-F.unix_micros("moment")).alias("earliest"), "outages"))
    return totals.groupBy(*day).agg(peak.alias("peak")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("outage_date"),
        "service_region",
        F.col("peak.customers").alias("peak_customers_out"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"),
        F.col("peak.outages").alias("outages_at_peak"),
    )


def overload_before_outage(readings: DataFrame, outages: DataFrame) -> DataFrame:
    """Per cause: outages, and how many had an overload in the day before and in the same day a week earlier.

    Only outages with readings in both spans are compared. Outages of an asset that start
    together share their spans, and repeated readings of a time count once.
    """
    starts = outages_once(outages).groupBy("asset_id", "outage_start", "cause").agg(F.count(F.lit(1)).alias("outages"))
    before, week_earlier = (F.struct(
        F.lit(days == 0).alias("before"),
        (F.col("outage_start") - F.expr(f"INTERVAL {24 * (days + 1)} HOURS")).alias("span_start"),
        (F.col("outage_start") - F.expr(f"INTERVAL {24 * days} HOURS")).alias("span_end"),
    ) for days in (0, 7))
    spans = starts.select("asset_id", "outage_start").distinct().select("*", F.inline(F.array(before, week_earlier)))
    times = readings.groupBy("asset_id", "reading_ts").agg(F.max(F.coalesce(F.col("capacity_utilization_pct") >= 100, F.lit(False))).alias("overloaded"))
    measured = in_force(times, spans, ["asset_id"], "reading_ts", "span_start", "span_end")
    found = measured.groupBy("asset_id", "outage_start").agg(
        F.max(F.when(F.col("before"), F.col("overloaded"))).alias("day_before"),
        F.max(F.when(~F.col("before"), F.col("overloaded"))).alias("week_earlier"),
    ).where("day_before IS NOT NULL AND week_earlier IS NOT NULL")
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("outages"))), F.lit(0)).alias
    return starts.join(found, ["asset_id", "outage_start"], "left").groupBy("cause").agg(
        F.sum("outages").alias("outages"),
        count(F.col("day_before").isNotNull())("compared_outages"),
        count(F.col("day_before"))("overloaded_before"),
        count(F.col("week_earlier"))("overloaded_week_earlier"),
    )


def asset_history(assets: DataFrame) -> DataFrame:
    """The capacity of each asset over time: asset_id, capacity_in_force, valid_from, valid_to.

    ``assets`` are validated rows. A version is in force from its landing until the next
    lands; one without a landing time has always been. Of versions that landed together
    the newest file counts, then the greatest file name and capacity.
    """
    newest = F.max(F.struct("_source_modified_at", "_source_file", "capacity_mw")).alias("newest")
    versions = assets.groupBy("asset_id", F.coalesce("ingest_ts", F.lit(ALWAYS).cast("timestamp")).alias("valid_from")).agg(newest)
    return versions.select(
        "asset_id", F.col("newest.capacity_mw").alias("capacity_in_force"), "valid_from",
        F.lead("valid_from").over(Window.partitionBy("asset_id").orderBy("valid_from")).alias("valid_to"),
    )


def capacity_history_overloads(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Per asset: readings, overloads by the capacity that landed with them and by that in force.

    ``readings`` are landed rows; those that break no rule but that on capacity take part,
    if the asset's history reaches back to them.
    """
    usable = readings.where(FEEDS["meter_readings"].valid(ignoring="valid_reading_capacity")).select("asset_id", "reading_ts", "capacity_mw", "demand_mw")
    rows = in_force(usable, history, ["asset_id"], "reading_ts", "valid_from", "valid_to")
    own = F.coalesce(F.col("capacity_mw") > 0, F.lit(False))
    as_landed = utilization_pct(F.col("demand_mw"), F.when(own, F.col("capacity_mw")))
    actual = utilization_pct(F.col("demand_mw"), F.col("capacity_in_force"))
    return rows.select("asset_id", own.alias("own"), as_landed.alias("as_landed"), actual.alias("actual")).groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(~F.col("own")).alias("repaired_readings"),
        F.count_if(F.col("as_landed") >= 100).alias("overloads_as_landed"),
        F.count_if(F.col("actual") >= 100).alias("overloads_in_force"),
        F.max("actual").alias("peak_utilization_pct"),
    )


def statement_cost(history: DataFrame, usage: DataFrame, prices: DataFrame) -> DataFrame:
    """The cost of each warehouse charged to its statements by the time they ran.

    The cost of a usage record is divided among the statements that ran during it, in
    proportion to their time within it; a record without any is charged to none. Records
    of one warehouse with the same limits are added up first. Both sides meet by the hour,
    so a busy warehouse is spread over its hours.
    """
    limits = ["warehouse_id", "usage_start_time", "usage_end_time"]
    priced = price_at_start(usage.withColumn("warehouse_id", F.col("usage_metadata.warehouse_id")).where("warehouse_id IS NOT NULL"), prices)
    costs = priced.groupBy(*limits).agg(F.sum(F.col("usage_quantity") * F.col("unit_price")).cast("double").alias("cost"))

    # Statements with one id may differ in any column; only exact repeats are one.
    ran = history.distinct().where("total_duration_ms > 0").select(
        "statement_id", F.col("compute.warehouse_id").alias("warehouse_id"), "start_time", "total_duration_ms",
        F.struct("compute", "execution_status").alias("others"),
    )
    statement = ran.columns
    ran = ran.withColumns({"from": F.col("start_time"), "to": _after(F.col("start_time"), F.col("total_duration_ms") * 1000)})
    ran = split(ran, "from", "to", HOUR, "hour")
    records = costs.withColumns({"opens": F.col("usage_start_time"), "closes": F.col("usage_end_time")})
    records = split(records, "opens", "closes", HOUR, "hour")
    micros = F.unix_micros(F.least("to", "closes")) - F.unix_micros(F.greatest("from", "opens"))
    shared = ran.join(records, ["warehouse_id", "hour"]).withColumn("micros", micros).where("micros > 0")
    totals = shared.groupBy(*limits).agg(F.sum("micros").alias("all_micros"))
    charged = shared.join(totals, limits).groupBy(*statement).agg(F.sum(F.col("cost") * F.col("micros") / F.col("all_micros")).alias("cost_usd"))
    return charged.select("statement_id", "warehouse_id", "start_time", "total_duration_ms", "cost_usd")
