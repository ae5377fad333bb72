"""Re-run saved dashboard tiles, each with the filter set saved with it.

Tiles are many and filter sets repeat, so the queries are not run tile by tile.
Each tile's filter text is read into (region, period, risk); the filters a tile's
query does not accept are set to 'All'; the distinct filter sets of each query are
then answered together:

* every gold row is expanded into the filter keys it satisfies -- its own region and
  'All'; 'All', 'July heat wave' when its month is 7 and 'Latest 30 days' when it lies
  within 29 days of the table's newest date; its own risk band and 'All' -- at most
  six copies of a row;
* the expanded rows are equi-joined with the distinct filter sets on those keys,
  which puts every row beside exactly the filter sets it passes;
* the query's aggregation runs once, grouped by filter set as well as by its own
  keys (``by`` in ``dashboard``).

Results are joined back to the tiles on (query, filter set). Each output row is one
result row of one tile, as JSON text in the query's column order, numbered in the
query's order. A tile whose filter set passes no rows keeps one row with a null
result. Unreadable filter text counts as no filters; a period the dashboard does
not know matches no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.filters import ALL, JULY_HEAT_WAVE, LATEST_30_DAYS, NEWEST, with_newest
from gridlake.operators import dashboard
from gridlake.operators.operations import parse_saved_filters

FS = ["fs_region", "fs_period", "fs_risk"]

# Filters each tile query accepts: (region, period, risk).
ACCEPTS = {
    "executive_summary": (True, True, False),
    "regional_impact": (True, True, False),
    "kpi_trend": (True, True, False),
    "reliability_trend": (True, True, False),
    "outage_causes": (True, True, False),
    "feeder_risk": (True, False, True),
    "exposure_trend": (False, False, False),
    "anomaly_trend": (False, False, False),
    "load_weather": (False, False, False),
}


def tile_filter_sets(items: DataFrame) -> DataFrame:
    """Tiles with their filter set, restricted to what the tile's query accepts."""
    parsed = parse_saved_filters(F.col("filters_json"))
    region = F.when(parsed["valid"], parsed["region"]).otherwise(F.lit(ALL))
    period = F.when(parsed["valid"], parsed["period"]).otherwise(F.lit(ALL))
    risk = F.when(parsed["valid"], parsed["risk"]).otherwise(F.lit(ALL))

    def accepted(i: int, value: Column) -> Column:
        cond = None
        for visual, flags in ACCEPTS.items():
            if flags[i]:
                cond = F.col("visual_id") == visual if cond is None else cond | (F.col("visual_id") == visual)
        return F.when(cond, value).otherwise(F.lit(ALL))

    return items.select(
        "item_id", "report_id", "visual_id",
        accepted(0, region).alias("fs_region"),
        accepted(1, period).alias("fs_period"),
        accepted(2, risk).alias("fs_risk"),
    )


def _keys(values: list[Column]) -> Column:
    return F.array_compact(F.array(*values))


def expand(df: DataFrame, sets: DataFrame, date_col: str | None, region: bool, period: bool, risk: bool) -> DataFrame:
    """Rows of ``df`` beside each filter set of ``sets`` they pass (an equi-join on the keys)."""
    all_ = F.lit(ALL)
    rk = _keys([F.col("service_region"), all_]) if region else F.array(all_)
    if period:
        d = F.col(date_col)
        df = with_newest(df, date_col)
        pk = _keys([all_, F.when(F.month(d) == 7, F.lit(JULY_HEAT_WAVE)),
                    F.when(d >= F.date_sub(F.col(NEWEST), 29), F.lit(LATEST_30_DAYS))])
    else:
        pk = F.array(all_)
    xk = _keys([F.col("risk_band"), all_]) if risk else F.array(all_)
    exploded = (
        df.withColumn("fs_region", F.explode(rk))
        .withColumn("fs_period", F.explode(pk))
        .withColumn("fs_risk", F.explode(xk))
    )
    # Distinct filter sets: bounded by the distinct saved filter texts, far fewer than rows.
    return exploded.join(sets.select(*FS).distinct(), FS)


def _as_rows(result: DataFrame, visual: str, order: list[Column]) -> DataFrame:
    cols = [c for c in result.columns if c not in FS and c != NEWEST]
    w = Window.partitionBy(*FS).orderBy(*order)
    return result.select(
        F.lit(visual).alias("visual_id"),
        *FS,
        F.row_number().over(w).cast("int").alias("row_no"),
        F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row_json"),
    )


def rerun_tiles(items: DataFrame, kpis: DataFrame, risk: DataFrame, root_cause: DataFrame,
                load_weather: DataFrame, as_of) -> DataFrame:
    """One row per result row of each saved tile's query under its saved filters."""
    tiles = tile_filter_sets(items)
    sets = {v: tiles.where(F.col("visual_id") == v) for v in ACCEPTS}

    kp = {v: expand(kpis, sets[v], "metric_date", True, True, False)
          for v in ("executive_summary", "regional_impact", "kpi_trend", "reliability_trend")}
    # The headline query answers every filter set with one row, also when no row passes.
    summary = dashboard.executive_summary(kp["executive_summary"], as_of, by=FS)
    summary = sets["executive_summary"].select(*FS).distinct().join(summary, FS, "left").withColumn(
        "last_refreshed_at", F.coalesce(F.col("last_refreshed_at"), dashboard.refreshed_label(as_of))
    )
    results = [
        _as_rows(summary, "executive_summary", [F.lit(1)]),
        _as_rows(dashboard.regional_impact(kp["regional_impact"], by=FS), "regional_impact",
                 [F.col("financial_impact_usd").desc(), F.col("service_region").asc_nulls_last()]),
        _as_rows(dashboard.kpi_trend(kp["kpi_trend"], by=FS), "kpi_trend", [F.col("metric_date").desc()]),
        _as_rows(dashboard.reliability_trend(kp["reliability_trend"], by=FS), "reliability_trend",
                 [F.col("metric_date")]),
        _as_rows(dashboard.outage_causes(expand(root_cause, sets["outage_causes"], "outage_date", True, True, False), by=FS),
                 "outage_causes", [F.col("financial_impact_usd").desc(), F.col("cause").asc_nulls_last()]),
        _as_rows(dashboard.feeder_risk_top(expand(risk, sets["feeder_risk"], None, True, False, True), by=FS),
                 "feeder_risk", [F.col("rank")]),
        _as_rows(_unfiltered(dashboard.exposure_trend(kpis)), "exposure_trend",
                 [F.col("metric_date"), F.col("service_region").asc_nulls_last()]),
        _as_rows(_unfiltered(dashboard.anomaly_trend(kpis)), "anomaly_trend",
                 [F.abs(F.col("z_score")).desc(), F.col("metric_date"), F.col("service_region").asc_nulls_last()]),
        _as_rows(_unfiltered(dashboard.heatwave_load_weather(load_weather)), "load_weather",
                 [F.col("metric_date"), F.col("service_region").asc_nulls_last()]),
    ]
    answered = results[0]
    for r in results[1:]:
        answered = answered.unionByName(r)
    out = tiles.join(answered, ["visual_id", *FS], "left")
    return out.select(
        "item_id", "report_id", "visual_id",
        F.col("fs_region").alias("region"), F.col("fs_period").alias("period"), F.col("fs_risk").alias("risk"),
        "row_no", "row_json",
    )


def _unfiltered(result: DataFrame) -> DataFrame:
    return result.select(*[F.lit(ALL).alias(c) for c in FS], *result.columns)

