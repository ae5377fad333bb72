"""Operations reports that sit beside the grid dashboard.

They read the platform's own logs: model gateway requests, assistant questions,
statement history, billing records with their list prices, job and pipeline run
timelines, and the saved dashboard tiles. Each is a filter plus one aggregate or
one join, planned by Catalyst; rolling windows are relative to an ``as_of`` instant
so that a rerun over the same tables gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.columns import as_decimal, timestamp_value
from gridlake.functions.periods import in_force
from gridlake.sources.landing import json_object

SEVEN_DAYS = "INTERVAL 7 DAYS"
# Relative rank error allowed to the approximate percentiles (1 / accuracy).
PERCENTILE_ACCURACY = 10000
PROJECT_RUN_MARKER = "Load Watch"
PIPELINE_NAME = "Load Watch Medallion"


def since(df: DataFrame, ts_col: str, as_of, window: str = SEVEN_DAYS) -> DataFrame:
    """Rows at or after ``as_of`` minus the window (an interval literal; no upper bound)."""
    return df.where(F.col(ts_col) >= timestamp_value(as_of) - F.expr(window))


def rounded_mean(col: Column, scale: int) -> Column:
    """Mean of an integer column, rounded half away from zero, as a double.

    The mean is taken as an exact decimal ratio before rounding, so a value that
    lies exactly on a half is rounded the same way on every engine.
    """
    exact = F.try_divide(F.sum(col).cast("decimal(38,0)"), F.count(col))
    return F.round(exact, scale).cast("double")


def ai_usage(questions: DataFrame, as_of) -> DataFrame:
    """Seven-day use of the question assistant: volume, ratings, helpful share, p95 latency."""
    rows = since(questions, "created_at", as_of)
    rated = F.count("feedback")
    up = F.count_if(F.col("feedback") == "up")
    helpful = F.when(rated > 0, F.round(F.lit(100).cast("decimal(38,0)") * up / rated, 1))
    p95 = F.percentile_approx("latency_ms", 0.95, PERCENTILE_ACCURACY)
    return rows.agg(
        F.count(F.lit(1)).alias("questions_7d"),
        rated.alias("rated_answers"),
        helpful.cast("double").alias("helpful_pct"),
        F.round(p95.cast("decimal(20,0)") / 1000, 2).cast("double").alias("p95_s"),
    )


def ai_gateway_usage(usage: DataFrame, as_of) -> DataFrame:
    """Seven-day gateway traffic per model and API type, largest token volume first."""
    rows = since(usage, "event_time", as_of)
    return (
        rows.groupBy("destination_model", "api_type")
        .agg(
            F.count(F.lit(1)).alias("requests_7d"),
            F.sum("input_tokens").alias("input_tokens_7d"),
            F.sum("output_tokens").alias("output_tokens_7d"),
            F.sum("total_tokens").alias("total_tokens_7d"),
            rounded_mean(F.col("latency_ms"), 0).alias("avg_latency_ms"),
        )
        .orderBy(
            F.col("total_tokens_7d").desc_nulls_last(),
            F.col("destination_model"),
            F.col("api_type"),
        )
    )


def query_latency(history: DataFrame, warehouse_id: str, as_of) -> DataFrame:
    """Approximate 95th-percentile statement duration (seconds) of one warehouse, last 7 days.

    ``history`` has ``start_time``, ``total_duration_ms`` and ``compute.warehouse_id``.
    """
    rows = since(history, "start_time", as_of).where(
        F.col("compute.warehouse_id") == F.lit(warehouse_id)
    )
    p95 = F.percentile_approx("total_duration_ms", 0.95, PERCENTILE_ACCURACY)
    return rows.agg(
        F.lit(warehouse_id).alias("warehouse_id"),
        F.count(F.lit(1)).alias("statements_7d"),
        F.round(p95.cast("decimal(20,0)") / 1000, 2).cast("double").alias("p95_duration_s"),
    )


def price_at_start(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Each usage record beside the list price valid when it started.

    Price periods are half open, ``[price_start_time, price_end_time)``, with a null
    end meaning still valid. Usage and prices meet by SKU and day, so a SKU with a large
    part of all usage is spread over its days.
    """
    listed = prices.select("sku_name", "price_start_time", "price_end_time", F.col("pricing.default").alias("unit_price"))
    return in_force(usage, listed, ["sku_name"], "usage_start_time", "price_start_time", "price_end_time")


def priced_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Usage records with the matching list price and their exact cost; unmatched records drop out."""
    joined = price_at_start(usage, prices)
    return joined.select(
        "record_id",
        "sku_name",
        "usage_date",
        F.col("usage_metadata.warehouse_id").alias("warehouse_id"),
        "usage_quantity",
        "price_start_time",
        F.col("unit_price").cast("decimal(18,6)").alias("unit_price"),
        (F.col("usage_quantity") * F.col("unit_price")).cast("decimal(37,12)").alias("cost_usd"),
    )


def warehouse_spend(usage: DataFrame, prices: DataFrame, warehouse_id: str, as_of) -> DataFrame:
    """Month-to-date spend of one warehouse, each record priced at the price valid at its start."""
    month_start = F.trunc(timestamp_value(as_of).cast("date"), "month")
    rows = usage.where(
        (F.col("usage_metadata.warehouse_id") == F.lit(warehouse_id)) & (F.col("usage_date") >= month_start)
    )
    cost = F.col("usage_quantity") * F.col("unit_price")
    return price_at_start(rows, prices).agg(
        as_decimal(F.sum(cost), 38, 2).alias("usd_mtd")
    )


def refresh_run_timeline(job_runs: DataFrame, updates: DataFrame, pipeline_id: str, k: int = 12) -> DataFrame:
    """The k latest runs of the project's jobs and of its layered refresh, newest first.

    Project jobs are those whose run name contains the project marker (case matters);
    every hourly slice of a run is its own row. Both sides are cut to k rows before
    the union, so the final sort sees at most 2k rows.
    """
    jobs = job_runs.where(F.col("run_name").contains(PROJECT_RUN_MARKER)).select(
        F.col("job_id").alias("run_key"),
        F.lit("Job").alias("kind"),
        F.col("run_name").alias("name"),
        "result_state",
        "trigger_type",
        F.col("run_duration_seconds").cast("bigint").alias("duration_seconds"),
        F.col("period_end_time").alias("finished_at"),
    )
    secs = F.unix_timestamp("period_end_time") - F.unix_timestamp("period_start_time")
    pipes = updates.where(F.col("pipeline_id") == F.lit(pipeline_id)).select(
        F.col("pipeline_id").alias("run_key"),
        F.lit("Pipeline").alias("kind"),
        F.lit(PIPELINE_NAME).alias("name"),
        "result_state",
        "trigger_type",
        secs.cast("bigint").alias("duration_seconds"),
        F.col("period_end_time").alias("finished_at"),
    )
    order = [F.col("finished_at").desc_nulls_last(), F.col("kind"), F.col("run_key"), F.col("name")]
    top_jobs = jobs.orderBy(*order).limit(k)
    top_pipes = pipes.orderBy(*order).limit(k)
    return top_jobs.unionByName(top_pipes).orderBy(*order).limit(k)


def report_item_counts(items: DataFrame) -> DataFrame:
    """Tiles per saved report and owner."""
    return items.groupBy("owner_email", "report_id").agg(F.count(F.lit(1)).alias("item_count"))


def next_item_position(items: DataFrame) -> DataFrame:
    """Position a new tile takes in each report: one past the largest used."""
    return items.groupBy("report_id").agg((F.max("position") + 1).cast("int").alias("next_position"))


def owner_report_items(items: DataFrame, owner_email: str, report_id: str) -> DataFrame:
    """One owner's tiles of one report in display order (position, then creation, then id)."""
    rows = items.where((F.col("owner_email") == F.lit(owner_email)) & (F.col("report_id") == F.lit(report_id)))
    order = [F.col("position"), F.col("created_at"), F.col("item_id")]
    return rows.select(
        F.row_number().over(Window.partitionBy("owner_email", "report_id").orderBy(*order)).cast("int").alias("display_order"),
        "item_id",
        "visual_id",
        "filters_json",
        "title",
        "position",
    ).orderBy("display_order")


FILTER_KEYS = ("region", "period", "risk")


def parse_saved_filters(filters_json: Column) -> dict[str, Column]:
    """Columns ``region``, ``period``, ``risk`` and ``valid`` read from saved filter text.

    The text must be a JSON object; a missing or null key reads as 'All'. Anything
    else (null, empty, malformed, an array or a scalar) is not valid and gives null
    filter values.
    """
    parsed = json_object(filters_json, "string")
    valid = parsed.isNotNull()
    out = {
        key: F.when(valid, F.coalesce(F.element_at(parsed, F.lit(key)), F.lit("All")))
        for key in FILTER_KEYS
    }
    out["valid"] = valid
    return out


def saved_filter_parse(items: DataFrame) -> DataFrame:
    """Each saved tile's filter set read into region, period and risk, with a validity flag."""
    cols = parse_saved_filters(F.col("filters_json"))
    return items.select(
        "item_id",
        "report_id",
        "visual_id",
        *[cols[k].alias(k) for k in FILTER_KEYS],
        cols["valid"].alias("valid"),
    )


SETTINGS_COLUMNS = ["owner_email", "tone", "landing_page", "default_filters_json", "updated_at"]


def latest_user_settings(settings_log: DataFrame, owner_email: str | None = None) -> DataFrame:
    """Newest saved dashboard settings per owner (or of one owner) from the settings change log.

    ``settings_log`` holds one row per save or delete: owner_email, tone, landing_page,
    default_filters_json, updated_at, change_id and op ('upsert' or 'delete'). A save
    replaces the owner's settings; a delete removes them.
    """
    from gridlake.operators.latest import compact_changes

    rows = settings_log
    if owner_email is not None:
        rows = rows.where(F.col("owner_email") == F.lit(owner_email))
    current = compact_changes(rows, "owner_email", ["updated_at", "change_id"])
    return current.select(*SETTINGS_COLUMNS)
