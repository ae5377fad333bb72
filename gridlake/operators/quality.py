"""Validation of the grid feeds: silver rows, quarantined rows and rule metrics.

All three outputs come from one ``FeedSpec`` rule list. They are narrow,
partition-local transformations (no shuffle), so the same functions serve a batch
refresh and a streaming micro-batch; the metrics are a single map-side-combined
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.feeds import FEEDS, FeedSpec
from gridlake.functions.columns import as_decimal, date_value, utc_date


def utilization_pct(demand_mw: Column, capacity_mw: Column) -> Column:
    """Demand in percent of capacity, rounded half away from zero."""
    return as_decimal(F.try_divide(F.lit(100) * demand_mw, capacity_mw), 8, 2)


def _derive(df: DataFrame, spec: FeedSpec, as_of=None) -> DataFrame:
    if spec.name == "meter_readings":
        return df.withColumns(
            {
                "reading_date": utc_date(F.col("reading_ts")),
                "capacity_utilization_pct": utilization_pct(F.col("demand_mw"), F.col("capacity_mw")),
            }
        )
    if spec.name == "outage_events":
        return df.withColumn("outage_date", utc_date(F.col("outage_start")))
    if spec.name == "weather_hourly":
        return df.withColumn("weather_date", utc_date(F.col("weather_ts")))
    if spec.name == "grid_assets":
        return df.withColumn(
            "asset_age_years",
            (F.year(asset_as_of(df, as_of)) - F.col("commissioned_year")).cast("int"),
        )
    raise ValueError(spec.name)


def asset_as_of(assets: DataFrame, as_of=None) -> Column:
    """The date asset ages are measured at.

    Defaults to the date of the newest landed asset file, so a rerun over the same
    data gives the same ages; pass a date to age the fleet at another day.
    """
    if as_of is not None:
        return date_value(as_of)
    return assets.select(F.to_date(F.max("_source_modified_at"))).scalar()


def validated(df: DataFrame, spec: FeedSpec | str, as_of=None) -> DataFrame:
    """Rows that pass every rule, all input columns kept, plus the derived columns."""
    spec = FEEDS[spec] if isinstance(spec, str) else spec
    return _derive(df.where(spec.valid()), spec, as_of)


def silver(df: DataFrame, spec: FeedSpec | str, as_of=None) -> DataFrame:
    """Rows that pass every rule, projected to the silver columns of the feed.

    Repeated rows stay repeated and text is kept as stored; only the projection and
    the derived columns differ from the input.
    """
    spec = FEEDS[spec] if isinstance(spec, str) else spec
    return validated(df, spec, as_of).select(*spec.silver_columns)


def quarantine(df: DataFrame, spec: FeedSpec | str, quarantined_at: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows that break at least one rule, unchanged, with the first broken rule and the columns ``keep``.

    Together with ``silver`` every input row lands in exactly one of the two.
    """
    spec = FEEDS[spec] if isinstance(spec, str) else spec
    bronze_cols = [n for n, _ in spec.bronze_columns]
    stamp = quarantined_at if quarantined_at is not None else F.current_timestamp()
    return df.where(~spec.valid()).select(
        *bronze_cols,
        *keep,
        spec.first_reason().alias("quarantine_reason"),
        stamp.alias("quarantined_at"),
    )


def expectation_columns(spec: FeedSpec) -> list[Column]:
    """Aggregate columns: one failure count per rule, plus the row count."""
    cols = [
        F.count_if(~F.coalesce(F.expr(passes), F.lit(False))).alias(name)
        for name, passes in spec.expectations
    ]
    return cols + [F.count(F.lit(1)).alias("__total")]


def expectation_metrics(df: DataFrame, spec: FeedSpec | str) -> DataFrame:
    """One row per rule of the feed: rows failing it (each rule on its own) and rows seen.

    A single aggregate over the feed (partial counts per partition, one tiny
    exchange), then unpivoted so that every rule has a row even when nothing broke it.
    """
    spec = FEEDS[spec] if isinstance(spec, str) else spec
    counts = df.agg(*expectation_columns(spec))
    names = [name for name, _ in spec.expectations]
    stacked = F.expr(
        "stack({n}, {pairs}) as (rule, failed_rows)".format(
            n=len(names), pairs=", ".join(f"'{r}', `{r}`" for r in names)
        )
    )
    return counts.select(
        F.lit(spec.name).alias("feed"), stacked, F.col("__total").alias("total_rows")
    ).select("feed", "rule", F.col("failed_rows").cast("bigint"), F.col("total_rows").cast("bigint"))


def conservation_counts(df: DataFrame, spec: FeedSpec | str) -> DataFrame:
    """Rows in, rows validated, rows quarantined and whether they balance, for one feed.

    One aggregate over the feed evaluates the silver predicate and the quarantine
    reason chain side by side, so a rule list whose two views disagree (a row in
    both outputs or in neither) shows up as an imbalance.
    """
    spec = FEEDS[spec] if isinstance(spec, str) else spec
    counts = df.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(spec.valid()).alias("silver_rows"),
        F.count_if(spec.first_reason().isNotNull()).alias("quarantine_rows"),
    )
    return counts.select(
        F.lit(spec.name).alias("feed"),
        F.col("bronze_rows").cast("bigint"),
        F.col("silver_rows").cast("bigint"),
        F.col("quarantine_rows").cast("bigint"),
        (F.col("bronze_rows") == F.col("silver_rows") + F.col("quarantine_rows")).alias("balanced"),
    )


def assert_balanced(report: DataFrame) -> None:
    """Fail the run when any feed of a conservation report does not balance."""
    broken = [r["feed"] for r in report.where(~F.col("balanced")).select("feed").collect()]
    if broken:
        raise RuntimeError(f"rows lost or doubled between bronze, silver and quarantine: {broken}")


def reason_summary(df: DataFrame, spec: FeedSpec | str) -> DataFrame:
    """Quarantined rows of one feed per first broken rule: the remediation work list."""
    spec = FEEDS[spec] if isinstance(spec, str) else spec
    rejected = df.where(~spec.valid()).select(spec.first_reason().alias("quarantine_reason"))
    return rejected.groupBy("quarantine_reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(spec.name).alias("feed"), "quarantine_reason", F.col("rows").cast("bigint")
    )


def late_reading_summary(bronze_readings: DataFrame) -> DataFrame:
    """Per landing batch: validated readings that arrived after their day, and how late.

    Landing time is the row's ``_source_modified_at``. A reading is late when it
    landed more than one day after its reading date; such readings reopen their day
    in the scorecard, which is what the late-batch refresh recomputes. One aggregate,
    partial per partition.
    """
    valid = validated(bronze_readings, "meter_readings")
    days_late = F.datediff(F.to_date(F.col("_source_modified_at")), F.col("reading_date"))
    rows = valid.select("batch_id", "reading_date", days_late.alias("days_late"))
    late = F.col("days_late") > 1
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(late).alias("late_readings"),
        F.max(F.when(late, F.col("days_late"))).cast("int").alias("max_days_late"),
        F.count_distinct(F.when(late, F.col("reading_date"))).alias("days_reopened"),
    )


def split_metrics(quarantined: DataFrame, bronze_count: DataFrame, spec: FeedSpec | str) -> DataFrame:
    """Rule metrics of a feed from its quarantined rows and its bronze row count.

    Equal to ``expectation_metrics`` over bronze, because rows outside quarantine
    break no rule. ``bronze_count`` is a one-row DataFrame with column ``n``.
    """
    spec = FEEDS[spec] if isinstance(spec, str) else spec
    failed = quarantined.agg(*expectation_columns(spec)[:-1])
    names = [name for name, _ in spec.expectations]
    stacked = F.expr(
        "stack({n}, {pairs}) as (rule, failed_rows)".format(
            n=len(names), pairs=", ".join(f"'{r}', `{r}`" for r in names)
        )
    )
    # The total is attached as a scalar subquery over the one-row count.
    per_rule = failed.select(stacked).select(
        F.lit(spec.name).alias("feed"), "rule", F.col("failed_rows").cast("bigint"),
    )
    total = bronze_count.select(F.col("n").cast("bigint").alias("total_rows"))
    return per_rule.withColumn("total_rows", total.scalar())
