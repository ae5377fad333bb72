"""Gold tables: daily scorecard, asset risk ranking, outage root cause, load vs weather.

Every gold table is an aggregate of silver rows. Aggregations run partial-then-final
(map-side combine), so a hot asset or region only costs one partial row per input
partition; joins happen after aggregation, between tables whose size is bounded by
days x regions or by the number of assets.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.columns import as_decimal, exact_mean
from gridlake.operators.latest import latest_version

# Column descriptions stored with each gold table (checked after every refresh).
EXECUTIVE_KPIS_COMMENTS = {
    "metric_date": "Calendar day (UTC) the figures describe; the time axis of the scorecard",
    "service_region": "Service region as landed; the geographic slice of the scorecard",
    "peak_demand_mw": "Highest metered demand of the day in the region, in megawatts",
    "avg_capacity_utilization_pct": "Mean of reading-level demand as a percent of asset capacity",
    "peak_capacity_utilization_pct": "Highest reading-level demand as a percent of capacity; above 100 is an overload",
    "overload_readings": "Number of readings at or above 100 percent of capacity",
    "outage_count": "Validated outage events that started that day in the region",
    "customers_affected": "Customers affected summed over the outage events (a customer may count twice)",
    "customer_minutes_interrupted": "Sum over outages of duration in minutes times customers affected",
    "restoration_cost_usd": "Field restoration cost of the outages, US dollars",
    "lost_revenue_usd": "Revenue lost to the outages, US dollars",
    "reliability_score": "Index from 0 to 100 falling by one point per 50,000 customer minutes interrupted",
}
FEEDER_RISK_COMMENTS = {
    "asset_id": "Identifier of the substation, transformer or feeder",
    "asset_type": "Equipment class of the asset",
    "service_region": "Service region the asset belongs to",
    "criticality": "Operational criticality tier of the asset",
    "asset_age_years": "Years since commissioning at the refresh date",
    "capacity_mw": "Rated capacity of the asset in megawatts",
    "peak_utilization_pct": "Highest reading-level demand as a percent of rated capacity",
    "avg_utilization_pct": "Mean reading-level demand as a percent of rated capacity",
    "overload_hours": "Number of readings at or above 100 percent of capacity",
    "outage_count": "Validated outage events recorded against the asset",
    "customers_affected": "Customers affected summed over the asset's outages",
    "financial_impact_usd": "Restoration cost plus lost revenue of the asset's outages, US dollars",
    "risk_score": "Explainable risk score from load, overloads, outages, cost and criticality (0 to 99.9)",
    "risk_band": "Critical, High, Moderate or Low, from the unrounded risk score",
    "recommended_action": "Operational follow-up recommended for the risk band",
}
OUTAGE_ROOT_CAUSE_COMMENTS = {
    "outage_date": "Calendar day (UTC) the outages started",
    "service_region": "Service region as landed",
    "cause": "Outage cause as landed (text compared exactly)",
    "severity": "Outage severity class as landed",
    "outage_count": "Number of validated outage events in the group",
    "avg_duration_minutes": "Mean outage duration in minutes",
    "customers_affected": "Customers affected summed over the group",
    "restoration_cost_usd": "Restoration cost summed over the group, US dollars",
    "lost_revenue_usd": "Lost revenue summed over the group, US dollars",
    "total_financial_impact_usd": "Restoration cost plus lost revenue over the group, US dollars",
}
LOAD_WEATHER_COMMENTS = {
    "metric_date": "Calendar day (UTC) shared by the load and the weather figures",
    "service_region": "Service region as landed",
    "max_temperature_f": "Highest hourly temperature of the day, degrees Fahrenheit",
    "avg_temperature_f": "Mean hourly temperature of the day, degrees Fahrenheit",
    "max_wind_mph": "Highest hourly wind speed of the day, miles per hour",
    "weather_warning": "1 when any hour of the day carried a Warning alert, else 0",
    "peak_demand_mw": "Highest metered demand of the day in the region, in megawatts",
    "avg_capacity_utilization_pct": "Mean reading-level demand as a percent of capacity",
    "peak_capacity_utilization_pct": "Highest reading-level demand as a percent of capacity",
}
GOLD_COMMENTS = {
    "gold_executive_kpis": EXECUTIVE_KPIS_COMMENTS,
    "gold_feeder_risk": FEEDER_RISK_COMMENTS,
    "gold_outage_root_cause": OUTAGE_ROOT_CAUSE_COMMENTS,
    "gold_load_weather": LOAD_WEATHER_COMMENTS,
}

# Risk bands: lower bound of the unrounded score, band name, recommended action.
RISK_BANDS = [
    (85, "Critical", "Prioritize capacity upgrade and inspect within 7 days"),
    (70, "High", "Schedule engineering review and targeted maintenance"),
    (50, "Moderate", "Increase monitoring during peak and extreme weather"),
    (None, "Low", "Continue standard preventive maintenance"),
]


def with_comments(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """Attach a description to each column (kept in the Parquet schema on write)."""
    for name, text in comments.items():
        df = df.withMetadata(name, {"comment": text})
    return df


def daily_load(readings: DataFrame) -> DataFrame:
    """Silver readings by (reading_date, service_region): the load half of two gold tables."""
    pct = F.col("capacity_utilization_pct")
    return readings.groupBy(
        F.col("reading_date").alias("metric_date"), "service_region"
    ).agg(
        F.max("demand_mw").alias("peak_demand_mw"),
        exact_mean(pct).alias("avg_capacity_utilization_pct"),
        F.max(pct).alias("peak_capacity_utilization_pct"),
        F.count_if(pct >= 100).alias("overload_readings"),
    )


def daily_outages(outages: DataFrame) -> DataFrame:
    return outages.groupBy(
        F.col("outage_date").alias("metric_date"), "service_region"
    ).agg(
        F.count(F.lit(1)).alias("outage_count"),
        F.sum("customers_affected").alias("customers_affected"),
        F.sum(F.col("duration_minutes").cast("bigint") * F.col("customers_affected")).alias(
            "customer_minutes_interrupted"
        ),
        F.sum("restoration_cost_usd").alias("restoration_cost_usd"),
        F.sum("lost_revenue_usd").alias("lost_revenue_usd"),
    )


def executive_kpis(readings: DataFrame, outages: DataFrame) -> DataFrame:
    """Daily scorecard per region; the grain comes from readings (outage-only days drop out)."""
    load = daily_load(readings)
    out = daily_outages(outages)
    joined = load.join(out, ["metric_date", "service_region"], "left")
    cmi = F.coalesce(F.col("customer_minutes_interrupted"), F.lit(0).cast("bigint"))
    zero = F.lit(0)
    result = joined.select(
        "metric_date",
        "service_region",
        as_decimal(F.col("peak_demand_mw"), 14, 2).alias("peak_demand_mw"),
        as_decimal(F.col("avg_capacity_utilization_pct"), 8, 2).alias("avg_capacity_utilization_pct"),
        as_decimal(F.col("peak_capacity_utilization_pct"), 8, 2).alias("peak_capacity_utilization_pct"),
        F.col("overload_readings").cast("bigint"),
        F.coalesce(F.col("outage_count"), zero).cast("bigint").alias("outage_count"),
        F.coalesce(F.col("customers_affected"), zero).cast("bigint").alias("customers_affected"),
        cmi.alias("customer_minutes_interrupted"),
        as_decimal(F.coalesce(F.col("restoration_cost_usd"), zero), 16, 2).alias("restoration_cost_usd"),
        as_decimal(F.coalesce(F.col("lost_revenue_usd"), zero), 16, 2).alias("lost_revenue_usd"),
        as_decimal(F.greatest(zero, F.lit(100) - cmi * F.lit(Decimal("0.00002"))), 6, 2).alias("reliability_score"),
    )
    return with_comments(result, EXECUTIVE_KPIS_COMMENTS)


def current_assets(assets_valid: DataFrame) -> DataFrame:
    """Newest valid version of each asset (see ``latest_version``).

    ``assets_valid`` is the validated asset feed with its lineage columns
    (``quality.validated``), which the version order needs.
    """
    attrs = [
        "asset_type", "service_region", "capacity_mw", "criticality",
        "commissioned_year", "asset_age_years",
    ]
    return latest_version(assets_valid, "asset_id", attrs)


def risk_score_expr(peak, overloads, outage_count, impact, criticality):
    crit = (
        F.when(criticality == "Critical", F.lit(5))
        .when(criticality == "High", F.lit(Decimal("2.5")))
        .otherwise(F.lit(0))
    )
    raw = (
        F.lit(Decimal("0.35")) * peak
        + F.least(overloads, F.lit(40)) * F.lit(Decimal("0.6"))
        + F.least(outage_count, F.lit(20)) * F.lit(Decimal("0.7"))
        + F.least(impact * F.lit(Decimal("0.00001")), F.lit(15))
        + crit
    )
    return F.least(F.lit(Decimal("99.9")), raw)


def feeder_risk(assets_valid: DataFrame, readings: DataFrame, outages: DataFrame) -> DataFrame:
    """Asset risk ranking: one row per current asset that has silver telemetry.

    ``assets_valid`` is ``quality.validated`` of the asset feed; readings and outages
    are silver rows.
    """
    pct = F.col("capacity_utilization_pct")
    telemetry = readings.groupBy("asset_id").agg(
        F.max(pct).alias("peak_utilization_pct"),
        exact_mean(pct).alias("avg_utilization_pct"),
        F.count_if(pct >= 100).alias("overload_hours"),
    )
    per_asset_outages = outages.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("outage_count"),
        F.sum("customers_affected").alias("customers_affected"),
        F.sum(F.col("restoration_cost_usd") + F.col("lost_revenue_usd")).alias("financial_impact_usd"),
    )
    scored = (
        current_assets(assets_valid)
        .join(telemetry, "asset_id")
        .join(per_asset_outages, "asset_id", "left")
        .withColumns(
            {
                "outage_count": F.coalesce(F.col("outage_count"), F.lit(0)).cast("bigint"),
                "customers_affected": F.coalesce(F.col("customers_affected"), F.lit(0)).cast("bigint"),
                "financial_impact_usd": as_decimal(
                    F.coalesce(F.col("financial_impact_usd"), F.lit(0)), 16, 2
                ),
            }
        )
    )
    s = risk_score_expr(
        F.col("peak_utilization_pct"),
        F.col("overload_hours"),
        F.col("outage_count"),
        F.col("financial_impact_usd"),
        F.col("criticality"),
    )
    band = action = None
    for low, name, text in RISK_BANDS:
        if low is None:
            band, action = band.otherwise(F.lit(name)), action.otherwise(F.lit(text))
        elif band is None:
            band, action = F.when(F.col("_s") >= low, F.lit(name)), F.when(F.col("_s") >= low, F.lit(text))
        else:
            band, action = band.when(F.col("_s") >= low, F.lit(name)), action.when(F.col("_s") >= low, F.lit(text))
    result = scored.withColumn("_s", s).select(
        "asset_id",
        "asset_type",
        "service_region",
        "criticality",
        "asset_age_years",
        "capacity_mw",
        as_decimal(F.col("peak_utilization_pct"), 8, 2).alias("peak_utilization_pct"),
        as_decimal(F.col("avg_utilization_pct"), 8, 2).alias("avg_utilization_pct"),
        F.col("overload_hours").cast("bigint"),
        "outage_count",
        "customers_affected",
        "financial_impact_usd",
        as_decimal(F.col("_s"), 6, 2).alias("risk_score"),
        band.alias("risk_band"),
        action.alias("recommended_action"),
    )
    return with_comments(result, FEEDER_RISK_COMMENTS)


def outage_root_cause(outages: DataFrame) -> DataFrame:
    """Outages by (date, region, cause, severity); outage-only days are kept here."""
    result = outages.groupBy("outage_date", "service_region", "cause", "severity").agg(
        F.count(F.lit(1)).cast("bigint").alias("outage_count"),
        as_decimal(exact_mean(F.col("duration_minutes").cast("decimal(10,0)")), 10, 2).alias(
            "avg_duration_minutes"
        ),
        F.sum("customers_affected").cast("bigint").alias("customers_affected"),
        as_decimal(F.sum("restoration_cost_usd"), 16, 2).alias("restoration_cost_usd"),
        as_decimal(F.sum("lost_revenue_usd"), 16, 2).alias("lost_revenue_usd"),
        as_decimal(
            F.sum(F.col("restoration_cost_usd") + F.col("lost_revenue_usd")), 16, 2
        ).alias("total_financial_impact_usd"),
    )
    return with_comments(result, OUTAGE_ROOT_CAUSE_COMMENTS)


def daily_weather(weather: DataFrame) -> DataFrame:
    temp = F.col("temperature_f")
    return weather.groupBy(F.col("weather_date").alias("metric_date"), "service_region").agg(
        F.max(temp).alias("max_temperature_f"),
        exact_mean(temp).alias("avg_temperature_f"),
        F.max("wind_mph").alias("max_wind_mph"),
        F.max(F.when(F.col("alert_level") == "Warning", 1).otherwise(0)).alias("weather_warning"),
    )


def load_weather(readings: DataFrame, weather: DataFrame, load: DataFrame | None = None) -> DataFrame:
    """Daily load beside daily weather; only days and regions present on both sides."""
    load = daily_load(readings) if load is None else load
    result = daily_weather(weather).join(load, ["metric_date", "service_region"]).select(
        "metric_date",
        "service_region",
        as_decimal(F.col("max_temperature_f"), 5, 1).alias("max_temperature_f"),
        as_decimal(F.col("avg_temperature_f"), 5, 1).alias("avg_temperature_f"),
        as_decimal(F.col("max_wind_mph"), 5, 1).alias("max_wind_mph"),
        F.col("weather_warning").cast("int"),
        as_decimal(F.col("peak_demand_mw"), 14, 2).alias("peak_demand_mw"),
        as_decimal(F.col("avg_capacity_utilization_pct"), 8, 2).alias("avg_capacity_utilization_pct"),
        as_decimal(F.col("peak_capacity_utilization_pct"), 8, 2).alias("peak_capacity_utilization_pct"),
    )
    return with_comments(result, LOAD_WEATHER_COMMENTS)
