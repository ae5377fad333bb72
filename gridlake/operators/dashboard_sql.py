"""DuckDB statements stating what the dashboard queries return for a filter set (used by the tests)."""

from gridlake.functions.sqltext import exact_mean, round_decimal
from gridlake.operators.gold_sql import over_gold

_IMPACT = "(restoration_cost_usd + lost_revenue_usd)"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def filtered(table: str, date_col: str | None, region: str = "All", period: str = "All", risk: str = "All") -> str:
    """A subquery of ``table`` keeping the rows that pass a dashboard filter set."""
    conds = ["true"]
    if region != "All":
        conds.append(f"service_region = {_quote(region)}")
    if date_col is not None and period == "July heat wave":
        conds.append(f"month({date_col}) = 7")
    elif date_col is not None and period == "Latest 30 days":
        conds.append(f"{date_col} >= (SELECT max({date_col}) FROM {table}) - INTERVAL 29 DAYS")
    if risk != "All":
        conds.append(f"risk_band = {_quote(risk)}")
    return f"(SELECT * FROM {table} WHERE {' AND '.join(conds)})"


_REFRESHED = (
    "(SELECT max(_source_modified_at) FROM (SELECT _source_modified_at FROM meter_readings "
    "UNION ALL SELECT _source_modified_at FROM outage_events))"
)
_NEWEST = "(SELECT max(metric_date) FROM gold_executive_kpis)"


def executive_summary_sql(region: str = "All", period: str = "All") -> str:
    return over_gold(
        f"""SELECT CAST(MAX(peak_demand_mw) AS DECIMAL(14,1)) AS peak_demand_mw,
  {exact_mean('avg_capacity_utilization_pct', 2, 1, 8)} AS avg_utilization_pct,
  CAST(SUM(outage_count) AS BIGINT) AS outage_count,
  CAST(SUM(customers_affected) AS BIGINT) AS customers_affected,
  CAST(SUM({_IMPACT}) AS DECIMAL(26,0)) AS financial_impact_usd,
  {exact_mean('reliability_score', 2, 1, 6)} AS reliability_score,
  strftime(MAX(metric_date), '%b %-d, %Y') AS data_period,
  strftime(timezone('America/New_York', {_REFRESHED}), '%-I:%M %p') AS last_refreshed_at,
  {exact_mean(f"CASE WHEN metric_date = {_NEWEST} THEN reliability_score END", 2, 1, 6)} AS current_reliability,
  {exact_mean(f"CASE WHEN metric_date = {_NEWEST} - INTERVAL 1 DAY THEN reliability_score END", 2, 1, 6)} AS prior_reliability
FROM {filtered("gold_executive_kpis", "metric_date", region, period)}""",
        "gold_executive_kpis",
    )


EXECUTIVE_SUMMARY_SQL = executive_summary_sql()


def feeder_risk_top_sql(region: str = "All", risk: str = "All") -> str:
    return over_gold(
        f"""SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, financial_impact_usd DESC, crank, asset_id) AS INTEGER) AS rank,
  asset_id, service_region, criticality, peak_utilization_pct, outage_count, financial_impact_usd,
  risk_score, risk_band, recommended_action
FROM (
  SELECT asset_id, service_region, criticality,
    CAST(peak_utilization_pct AS DECIMAL(8,1)) AS peak_utilization_pct, outage_count,
    CAST(financial_impact_usd AS DECIMAL(15,0)) AS financial_impact_usd,
    CAST(risk_score AS DECIMAL(6,1)) AS risk_score, risk_band, recommended_action,
    CASE WHEN criticality = 'Critical' THEN 1 WHEN criticality = 'High' THEN 2 ELSE 3 END AS crank
  FROM {filtered("gold_feeder_risk", None, region, "All", risk)}
)
ORDER BY rank LIMIT 6""",
        "gold_feeder_risk",
    )


FEEDER_RISK_TOP_SQL = feeder_risk_top_sql()


def outage_causes_sql(region: str = "All", period: str = "All") -> str:
    return over_gold(
        f"""SELECT cause, CAST(SUM(outage_count) AS BIGINT) AS outage_count,
  CAST(SUM(customers_affected) AS BIGINT) AS customers_affected,
  CAST(SUM(total_financial_impact_usd) AS DECIMAL(25,0)) AS financial_impact_usd
FROM {filtered("gold_outage_root_cause", "outage_date", region, period)} GROUP BY cause""",
        "gold_outage_root_cause",
    )


OUTAGE_CAUSES_SQL = outage_causes_sql()


def regional_impact_sql(region: str = "All", period: str = "All") -> str:
    return over_gold(
        f"""SELECT service_region, CAST(SUM(customers_affected) AS BIGINT) AS customers_affected,
  CAST(SUM({_IMPACT}) AS DECIMAL(26,0)) AS financial_impact_usd,
  {exact_mean('reliability_score', 2, 1, 6)} AS reliability_score
FROM {filtered("gold_executive_kpis", "metric_date", region, period)} GROUP BY service_region""",
        "gold_executive_kpis",
    )


REGIONAL_IMPACT_SQL = regional_impact_sql()


def kpi_trend_sql(region: str = "All", period: str = "All") -> str:
    daily = f"""SELECT metric_date, CAST(MAX(peak_demand_mw) AS DECIMAL(14,1)) AS peak_demand_mw,
  {exact_mean('reliability_score', 2, 2, 7)} AS reliability_score,
  CAST(SUM(customers_affected) AS BIGINT) AS customers_affected,
  CAST(SUM({_IMPACT}) AS DECIMAL(26,0)) AS financial_impact_usd
FROM {filtered("gold_executive_kpis", "metric_date", region, period)} GROUP BY metric_date"""
    return over_gold(f"SELECT * FROM ({daily}) ORDER BY metric_date DESC LIMIT 12", "gold_executive_kpis")


KPI_TREND_SQL = kpi_trend_sql()


def reliability_trend_sql(region: str = "All", period: str = "All") -> str:
    return over_gold(
        f"""SELECT metric_date, {exact_mean('reliability_score', 2, 2, 7)} AS reliability_score
FROM {filtered("gold_executive_kpis", "metric_date", region, period)} GROUP BY metric_date""",
        "gold_executive_kpis",
    )


RELIABILITY_TREND_SQL = reliability_trend_sql()

EXPOSURE_TREND_SQL = over_gold(
    f"SELECT metric_date, service_region, CAST({_IMPACT} AS DECIMAL(16,0)) AS financial_impact_usd FROM gold_executive_kpis",
    "gold_executive_kpis",
)

ANOMALY_TREND_SQL = over_gold(
    f"""SELECT metric_date, service_region, CAST(x AS DECIMAL(16,0)) AS financial_impact_usd, round(z, 2) AS z_score
FROM (
  SELECT metric_date, service_region, x,
    CASE WHEN sd > 0 THEN (CAST(x AS DOUBLE) - mean) / sd END AS z
  FROM (
    SELECT metric_date, service_region, {_IMPACT} AS x,
      avg(CAST({_IMPACT} AS DOUBLE)) OVER (PARTITION BY service_region) AS mean,
      stddev_samp(CAST({_IMPACT} AS DOUBLE)) OVER (PARTITION BY service_region) AS sd
    FROM gold_executive_kpis
  )
)
WHERE abs(z) >= 2
ORDER BY abs(round(z, 2)) DESC, metric_date, service_region
LIMIT 10""",
    "gold_executive_kpis",
)

HEATWAVE_LOAD_WEATHER_SQL = over_gold(
    f"""SELECT metric_date, service_region, CAST(peak_demand_mw AS DECIMAL(14,1)) AS peak_demand_mw,
  {round_decimal('avg_temperature_f', 1, 1, 6)} AS avg_temperature_f
FROM gold_load_weather WHERE month(metric_date) = 7""",
    "gold_load_weather",
)

TOP_LOST_REVENUE_DAYS_SQL = over_gold(
    """SELECT metric_date, service_region, peak_capacity_utilization_pct, customers_affected, lost_revenue_usd,
  reliability_score
FROM gold_executive_kpis ORDER BY lost_revenue_usd DESC, metric_date, service_region LIMIT 20""",
    "gold_executive_kpis",
)

TOP_RISK_ASSETS_SQL = over_gold(
    """SELECT asset_id, service_region, risk_score, risk_band, recommended_action
FROM gold_feeder_risk ORDER BY risk_score DESC, asset_id LIMIT 20""",
    "gold_feeder_risk",
)

GOLD_KPI_SPAN_SQL = over_gold(
    "SELECT CAST(COUNT(*) AS BIGINT) AS rows, MIN(metric_date) AS min_date, MAX(metric_date) AS max_date FROM gold_executive_kpis",
    "gold_executive_kpis",
)

RISK_BAND_SUMMARY_SQL = over_gold(
    """SELECT risk_band, CAST(COUNT(*) AS BIGINT) AS assets,
  CAST(MIN(peak_utilization_pct) AS DECIMAL(9,1)) AS min_load,
  CAST(MAX(peak_utilization_pct) AS DECIMAL(9,1)) AS max_load
FROM gold_feeder_risk GROUP BY risk_band""",
    "gold_feeder_risk",
)

DISTINCT_REGIONS_SQL = over_gold(
    "SELECT DISTINCT service_region FROM gold_executive_kpis",
    "gold_executive_kpis",
)
