"""Result shaping for charts and narrative tiles: pivots, shares, scales, ranks.

These operate on the small results of the dashboard queries (a row per cause, region
or day), so windows without a partition key are fine here: their input is a handful
of rows, not a fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The four service regions that get their own chart series, in display order.
CHART_REGIONS = ["North", "South", "Central", "West"]

MEASURES = ("customers_affected", "financial_impact_usd", "reliability_score")


def exposure_pivot_by_region(exposure: DataFrame, regions: list[str] = CHART_REGIONS) -> DataFrame:
    """One row per date, one exposure column per region (exact region text)."""
    return (
        exposure.groupBy("metric_date")
        .pivot("service_region", regions)
        .agg(F.max("financial_impact_usd"))
        .orderBy("metric_date")
    )


def cause_share(causes: DataFrame) -> DataFrame:
    """Each cause's share of total exposure and its rank (ties by cause, nulls last)."""
    everything = Window.partitionBy()
    order = [F.col("financial_impact_usd").desc(), F.col("cause").asc_nulls_last()]
    total = F.sum("financial_impact_usd").over(everything)
    return causes.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cause",
        "financial_impact_usd",
        (
            F.col("financial_impact_usd").cast("double")
            / F.greatest(total.cast("double"), F.lit(1.0))
            * 100
        ).alias("share_pct"),
    ).orderBy("rank")


def region_bar_scale(regional: DataFrame, floor_pct: float = 8.0) -> DataFrame:
    """Bar width per region: exposure as a percent of the largest, never below the floor."""
    m = F.max("financial_impact_usd").over(Window.partitionBy()).cast("double")
    bar = F.when(
        m != 0,
        F.greatest(F.lit(floor_pct), F.col("financial_impact_usd").cast("double") / m * 100),
    )
    return regional.select("service_region", "financial_impact_usd", bar.alias("bar_pct")).orderBy(
        F.col("financial_impact_usd").desc(), F.col("service_region").asc_nulls_last()
    )


def regional_impact_by_measure(regional: DataFrame, measure: str = "financial_impact_usd", direction: str = "desc") -> DataFrame:
    """Regional rows ranked by a chosen measure and direction (nulls last, ties by region)."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}")
    if direction not in ("asc", "desc"):
        raise ValueError("direction must be 'asc' or 'desc'")
    m = F.col(measure)
    key = m.asc_nulls_last() if direction == "asc" else m.desc_nulls_last()
    order = [key, F.col("service_region").asc_nulls_last()]
    return regional.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "service_region",
        "customers_affected",
        "financial_impact_usd",
        "reliability_score",
    ).orderBy("rank")


def headline_insight(causes: DataFrame, regional: DataFrame, summary: DataFrame, target: float = 99.0) -> DataFrame:
    """One narrative row: top cause and share, top region and share, gap to the target.

    The three inputs are small; each is reduced to one row of partial fields, the
    rows are stacked with ``unionByName`` and folded by one global aggregate, so no
    join is needed to put them side by side.
    """
    def top_and_total(df: DataFrame, label: str, prefix: str) -> DataFrame:
        best = F.min(
            F.struct(
                F.col("financial_impact_usd").isNull().alias("unknown"),
                (-F.col("financial_impact_usd")).alias("neg"),
                F.col(label).isNull().alias("null_label"),
                F.col(label).alias("label"),
                F.col("financial_impact_usd").alias("value"),
            )
        )
        return df.agg(best.alias("best"), F.sum("financial_impact_usd").alias("total")).select(
            F.col("best.label").alias(f"{prefix}"),
            F.col("best.value").alias(f"{prefix}_impact_usd"),
            F.col("total").alias(f"{prefix}_total"),
        )

    cause = top_and_total(causes, "cause", "top_cause")
    region = top_and_total(regional, "service_region", "top_region")
    rel = summary.select(F.col("reliability_score").cast("double").alias("reliability"))
    stacked = cause.unionByName(region, allowMissingColumns=True).unionByName(rel, allowMissingColumns=True)
    folded = stacked.agg(
        *[F.max(c).alias(c) for c in stacked.columns if c != "top_cause" and c != "top_region"],
        F.max("top_cause").alias("top_cause"),
        F.max("top_region").alias("top_region"),
    )

    def share(top: str, total: str):
        return F.round(
            F.col(top).cast("double") / F.greatest(F.col(total).cast("double"), F.lit(1.0)) * 100
        ).cast("bigint")

    gap = F.col("reliability")
    return folded.select(
        "top_cause",
        F.col("top_cause_impact_usd").cast("decimal(25,0)").alias("top_cause_impact_usd"),
        F.col("top_cause_total").cast("decimal(35,0)").alias("total_cause_impact_usd"),
        share("top_cause_impact_usd", "top_cause_total").alias("top_cause_share_pct"),
        "top_region",
        share("top_region_impact_usd", "top_region_total").alias("top_region_share_pct"),
        F.round(F.abs(gap - F.lit(target)), 1).alias("reliability_gap"),
        F.when(gap.isNull(), F.lit(None).cast("string"))
        .when(gap < target, F.lit("below"))
        .otherwise(F.lit("above"))
        .alias("gap_direction"),
    )
