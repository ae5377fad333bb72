"""The dashboard query library over the gold tables.

Each function takes gold DataFrames (and a filter set where the query accepts one)
and returns a small result. Top-k queries end in ``orderBy(..).limit(k)``, which
Spark runs as a per-partition top-k followed by a merge (``TakeOrderedAndProject``),
never a global sort; positions are numbered after the limit, over at most k rows.
Sort keys always end in a unique column so equal values give a stable order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.columns import as_decimal, exact_mean, timestamp_value
from gridlake.functions.filters import NEWEST, Filters, apply_filters, with_newest

REPORT_TIME_ZONE = "America/New_York"


def _impact(df: DataFrame) -> Column:
    return F.col("restoration_cost_usd") + F.col("lost_revenue_usd")


def number_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based position in ``order``; only for results already cut to a few rows."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)


def refreshed_label(as_of) -> Column:
    """The refresh time shown on the dashboard: ``as_of`` in New York time as 'h:mm a'."""
    return F.date_format(F.from_utc_timestamp(timestamp_value(as_of), REPORT_TIME_ZONE), "h:mm a")


def executive_summary(kpis: DataFrame, as_of, filters: Filters | None = None, by: list[str] | None = None) -> DataFrame:
    """Headline figures of the filtered scorecard, in one row (also when nothing passes).

    The greatest date of the unfiltered scorecard (for today's and yesterday's
    reliability) is a window maximum over the scorecard rows, so the scorecard is
    computed once. With ``by``, one row per value of those columns instead; the rows
    are then already filtered and carry ``__newest``.
    """
    newest = F.col(NEWEST)
    rows = apply_filters(with_newest(kpis, "metric_date"), filters, "metric_date")
    rel = F.col("reliability_score")
    grouped = rows.groupBy(*by) if by else rows
    return grouped.agg(
        as_decimal(F.max("peak_demand_mw"), 14, 1).alias("peak_demand_mw"),
        as_decimal(exact_mean(F.col("avg_capacity_utilization_pct")), 8, 1).alias("avg_utilization_pct"),
        F.sum("outage_count").cast("bigint").alias("outage_count"),
        F.sum("customers_affected").cast("bigint").alias("customers_affected"),
        as_decimal(F.sum(_impact(rows)), 26, 0).alias("financial_impact_usd"),
        as_decimal(exact_mean(rel), 6, 1).alias("reliability_score"),
        F.date_format(F.max("metric_date"), "MMM d, yyyy").alias("data_period"),
        refreshed_label(as_of).alias("last_refreshed_at"),
        as_decimal(exact_mean(F.when(F.col("metric_date") == newest, rel)), 6, 1).alias("current_reliability"),
        as_decimal(
            exact_mean(F.when(F.col("metric_date") == F.date_sub(newest, 1), rel)), 6, 1
        ).alias("prior_reliability"),
    )


def criticality_rank() -> Column:
    return F.when(F.col("criticality") == "Critical", 1).when(F.col("criticality") == "High", 2).otherwise(3)


def feeder_risk_top(risk: DataFrame, filters: Filters | None = None, k: int = 6, by: list[str] | None = None) -> DataFrame:
    """The k riskiest assets after region and risk-band filters, numbered from 1.

    With ``by``, the k riskiest per value of those columns (rows already filtered).
    """
    by = by or []
    rows = apply_filters(risk, filters, use_period=False, use_risk=True).select(
        *by,
        "asset_id",
        "service_region",
        "criticality",
        as_decimal(F.col("peak_utilization_pct"), 8, 1).alias("peak_utilization_pct"),
        "outage_count",
        as_decimal(F.col("financial_impact_usd"), 15, 0).alias("financial_impact_usd"),
        as_decimal(F.col("risk_score"), 6, 1).alias("risk_score"),
        "risk_band",
        "recommended_action",
    )
    order = [
        F.col("risk_score").desc(),
        F.col("financial_impact_usd").desc(),
        criticality_rank().asc(),
        F.col("asset_id").asc(),
    ]
    if by:
        return top_per_group(rows, by, order, k)
    return number_rows(rows.orderBy(*order).limit(k), order)


TOP_K_BUCKETS = 64


def top_per_group(df: DataFrame, by: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows of each group in ``order``, numbered from 1.

    Two stages, so that a group holding most rows never lands in one task: rows are
    first ranked within (group, hash bucket of the row) and only each bucket's first
    k kept; the final ranking per group then sees at most k x buckets rows.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(TOP_K_BUCKETS))
    staged = df.withColumn("__bucket", bucket)
    first = staged.withColumn(
        "__r", F.row_number().over(Window.partitionBy(*by, "__bucket").orderBy(*order))
    ).where(F.col("__r") <= k).drop("__r", "__bucket")
    ranked = first.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("int"))
    return ranked.where(F.col(name) <= k).select(name, *df.columns)


def outage_causes(root_cause: DataFrame, filters: Filters | None = None, by: list[str] | None = None) -> DataFrame:
    """Pareto of causes: events, customers and financial impact per cause, largest first."""
    rows = apply_filters(root_cause, filters, "outage_date")
    out = (
        rows.groupBy(*(by or []), "cause")
        .agg(
            F.sum("outage_count").cast("bigint").alias("outage_count"),
            F.sum("customers_affected").cast("bigint").alias("customers_affected"),
            as_decimal(F.sum("total_financial_impact_usd"), 25, 0).alias("financial_impact_usd"),
        )
    )
    return out if by else out.orderBy(F.col("financial_impact_usd").desc(), F.col("cause").asc_nulls_last())


def regional_impact(kpis: DataFrame, filters: Filters | None = None, by: list[str] | None = None) -> DataFrame:
    """Customers, financial exposure and mean reliability per region, largest exposure first."""
    rows = apply_filters(kpis, filters, "metric_date")
    out = (
        rows.groupBy(*(by or []), "service_region")
        .agg(
            F.sum("customers_affected").cast("bigint").alias("customers_affected"),
            as_decimal(F.sum(_impact(rows)), 26, 0).alias("financial_impact_usd"),
            as_decimal(exact_mean(F.col("reliability_score")), 6, 1).alias("reliability_score"),
        )
    )
    return out if by else out.orderBy(F.col("financial_impact_usd").desc(), F.col("service_region").asc_nulls_last())


def _daily(kpis: DataFrame, filters: Filters | None, by: list[str] | None = None) -> DataFrame:
    rows = apply_filters(kpis, filters, "metric_date")
    return rows.groupBy(*(by or []), "metric_date").agg(
        as_decimal(F.max("peak_demand_mw"), 14, 1).alias("peak_demand_mw"),
        as_decimal(exact_mean(F.col("reliability_score")), 7, 2).alias("reliability_score"),
        F.sum("customers_affected").cast("bigint").alias("customers_affected"),
        as_decimal(F.sum(_impact(rows)), 26, 0).alias("financial_impact_usd"),
    )


def kpi_trend(kpis: DataFrame, filters: Filters | None = None, days: int = 12, by: list[str] | None = None) -> DataFrame:
    """The latest ``days`` scorecard days after filters, newest first."""
    if by:
        daily = _daily(kpis, filters, by)
        return top_per_group(daily, by, [F.col("metric_date").desc()], days, "__rank").drop("__rank")
    return _daily(kpis, filters).orderBy(F.col("metric_date").desc()).limit(days)


def kpi_trend_chronological(kpis: DataFrame, filters: Filters | None = None, days: int = 12) -> DataFrame:
    """The same days as ``kpi_trend``, oldest first, for a trend line."""
    return kpi_trend(kpis, filters, days).orderBy("metric_date")


def reliability_trend(kpis: DataFrame, filters: Filters | None = None, by: list[str] | None = None) -> DataFrame:
    """Daily reliability averaged over regions after filters, in date order."""
    rows = apply_filters(kpis, filters, "metric_date")
    out = rows.groupBy(*(by or []), "metric_date").agg(
        as_decimal(exact_mean(F.col("reliability_score")), 7, 2).alias("reliability_score")
    )
    return out if by else out.orderBy("metric_date")


def exposure_trend(kpis: DataFrame) -> DataFrame:
    """Daily financial exposure per region (restoration plus lost revenue), by date."""
    return kpis.select(
        "metric_date",
        "service_region",
        as_decimal(_impact(kpis), 16, 0).alias("financial_impact_usd"),
    ).orderBy("metric_date", F.col("service_region").asc_nulls_last())


def anomaly_trend(kpis: DataFrame, k: int = 10, threshold: float = 2.0) -> DataFrame:
    """The k region-days whose exposure lies furthest from the region's own history.

    z is measured against the mean and sample standard deviation of all of the
    region's days (the day itself included). The statistics come from a window
    partitioned by region over the scorecard, whose size is days x regions.
    """
    x = _impact(kpis)
    by_region = Window.partitionBy("service_region")
    scored = kpis.select(
        "metric_date",
        "service_region",
        x.alias("x"),
        F.avg(x.cast("double")).over(by_region).alias("mean"),
        F.stddev_samp(x.cast("double")).over(by_region).alias("sd"),
    )
    z = F.when(F.col("sd") > 0, (F.col("x").cast("double") - F.col("mean")) / F.col("sd"))
    flagged = scored.withColumn("z", z).where(F.abs(F.col("z")) >= threshold)
    result = flagged.select(
        "metric_date",
        "service_region",
        as_decimal(F.col("x"), 16, 0).alias("financial_impact_usd"),
        F.round(F.col("z"), 2).alias("z_score"),
    )
    return result.orderBy(
        F.abs(F.col("z_score")).desc(), F.col("metric_date").asc(), F.col("service_region").asc_nulls_last()
    ).limit(k)


def heatwave_load_weather(load_weather: DataFrame) -> DataFrame:
    """July days of the load-weather table (any year), for the heat-wave chart."""
    return (
        load_weather.where(F.month("metric_date") == 7)
        .select(
            "metric_date",
            "service_region",
            as_decimal(F.col("peak_demand_mw"), 14, 1).alias("peak_demand_mw"),
            as_decimal(F.col("avg_temperature_f"), 6, 1).alias("avg_temperature_f"),
        )
        .orderBy("metric_date", F.col("service_region").asc_nulls_last())
    )


def top_lost_revenue_days(kpis: DataFrame, k: int = 20) -> DataFrame:
    return (
        kpis.select(
            "metric_date", "service_region", "peak_capacity_utilization_pct",
            "customers_affected", "lost_revenue_usd", "reliability_score",
        )
        .orderBy(F.col("lost_revenue_usd").desc(), "metric_date", F.col("service_region").asc_nulls_last())
        .limit(k)
    )


def top_risk_assets(risk: DataFrame, k: int = 20) -> DataFrame:
    return (
        risk.select("asset_id", "service_region", "risk_score", "risk_band", "recommended_action")
        .orderBy(F.col("risk_score").desc(), F.col("asset_id").asc())
        .limit(k)
    )


def gold_kpi_span(kpis: DataFrame) -> DataFrame:
    """Release check: rows of the scorecard and the dates they span."""
    return kpis.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("metric_date").alias("min_date"),
        F.max("metric_date").alias("max_date"),
    )


def risk_band_summary(risk: DataFrame) -> DataFrame:
    """Release check: assets per band with the lowest and highest peak utilisation."""
    return risk.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("assets"),
        as_decimal(F.min("peak_utilization_pct"), 9, 1).alias("min_load"),
        as_decimal(F.max("peak_utilization_pct"), 9, 1).alias("max_load"),
    )


def distinct_regions(kpis: DataFrame) -> DataFrame:
    """Region texts present in the scorecard, for slicers and chart series."""
    return kpis.select("service_region").distinct().orderBy(F.col("service_region").asc_nulls_first())
