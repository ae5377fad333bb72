"""DuckDB statements stating what the reports on simultaneous things return (used by the tests)."""

from gridlake.functions.sqltext import round_ratio, scaled, with_views
from gridlake.operators.ops_sql import PRICED_USAGE_SQL
from gridlake.operators.quality_sql import ASSETS_VALID, READINGS_VALID, SILVER_METER_READINGS_SQL, SILVER_OUTAGE_EVENTS_SQL

_OUTAGES_ONCE = "SELECT DISTINCT * EXCLUDE (batch_id, _source_file) FROM silver_outage_events WHERE outage_start IS NOT NULL"

# The sum can only grow when an outage starts or a day begins, so these moments suffice.
CUSTOMERS_OUT_PEAK_SQL = with_views(
    """SELECT outage_date, service_region, customers AS peak_customers_out, moment AS peak_at, outages AS outages_at_peak
FROM totals QUALIFY row_number() OVER (PARTITION BY outage_date, service_region ORDER BY customers DESC, moment) = 1""",
    silver_outage_events=SILVER_OUTAGE_EVENTS_SQL,
    runs=f"""SELECT service_region, customers_affected, outage_start AS a, outage_start + to_minutes(duration_minutes) AS b
FROM ({_OUTAGES_ONCE})""",
    moments="""SELECT service_region, a AS moment FROM runs UNION
SELECT service_region, unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM runs""",
    totals="""SELECT CAST(moment AS DATE) AS outage_date, m.service_region, moment,
  CAST(SUM(customers_affected) AS BIGINT) AS customers, COUNT(*) AS outages
FROM moments m JOIN runs r ON r.service_region IS NOT DISTINCT FROM m.service_region AND a <= moment AND moment < b GROUP BY ALL""",
)


def _in_span(start_hours: int, overloaded: str = "") -> str:
    return f"""EXISTS (SELECT 1 FROM silver_meter_readings r WHERE r.asset_id = o.asset_id {overloaded}
    AND reading_ts >= outage_start - INTERVAL {start_hours} HOUR AND reading_ts < outage_start - INTERVAL {start_hours - 24} HOUR)"""


_OVER = "AND capacity_utilization_pct >= 100"
OVERLOAD_BEFORE_OUTAGE_SQL = with_views(
    """SELECT cause, COUNT(*) AS outages, count_if(compared) AS compared_outages,
  count_if(compared AND before) AS overloaded_before, count_if(compared AND earlier) AS overloaded_week_earlier
FROM marked GROUP BY cause""",
    silver_outage_events=SILVER_OUTAGE_EVENTS_SQL,
    silver_meter_readings=SILVER_METER_READINGS_SQL,
    marked=f"""SELECT cause, {_in_span(24)} AND {_in_span(192)} AS compared,
  {_in_span(24, _OVER)} AS before, {_in_span(192, _OVER)} AS earlier FROM ({_OUTAGES_ONCE}) o""",
)


def _hundredths(capacity: str) -> str:
    return round_ratio("1000 * CAST(demand_mw * 1000 AS HUGEINT)", f"CAST({capacity} * 100 AS HUGEINT)")


CAPACITY_HISTORY_OVERLOADS_SQL = with_views(
    f"""SELECT asset_id, COUNT(*) AS readings, count_if(own IS NULL) AS repaired_readings,
  COUNT(*) FILTER (WHERE {_hundredths('own')} >= 10000) AS overloads_as_landed, count_if({_hundredths('actual')} >= 10000) AS overloads_in_force,
  {scaled(f"MAX({_hundredths('actual')})", 2, 8)} AS peak_utilization_pct
FROM matched GROUP BY asset_id""",
    usable=f"""SELECT row_number() OVER () AS n, * FROM meter_readings
WHERE reading_ts IS NOT NULL AND {READINGS_VALID.replace("AND capacity_mw > 0", "")}""",
    matched=f"""SELECT u.asset_id, u.demand_mw, CASE WHEN u.capacity_mw > 0 THEN u.capacity_mw END AS own, v.capacity_mw AS actual
FROM usable u JOIN (SELECT DISTINCT * FROM grid_assets WHERE {ASSETS_VALID}) v
  ON u.asset_id = v.asset_id AND (v.ingest_ts IS NULL OR v.ingest_ts <= u.reading_ts)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY v.ingest_ts DESC NULLS LAST, v._source_modified_at DESC NULLS LAST,
  v._source_file DESC NULLS LAST, v.capacity_mw DESC) = 1""",
)

STATEMENT_COST_SQL = with_views(
    """SELECT statement_id, warehouse_id, start_time, total_duration_ms, SUM(part) AS cost_usd
FROM (SELECT *, cost_usd::DOUBLE * ran / SUM(ran) OVER (PARTITION BY record) AS part FROM shared)
GROUP BY statement, statement_id, warehouse_id, start_time, total_duration_ms""",
    priced=PRICED_USAGE_SQL.replace("SELECT u.record_id", "SELECT row_number() OVER () AS record, u.usage_start_time, u.usage_end_time, u.record_id"),
    statements="""SELECT row_number() OVER () AS statement, *, compute.warehouse_id AS warehouse_id,
  start_time + to_microseconds(total_duration_ms * 1000) AS end_time
FROM (SELECT DISTINCT * FROM query_history) WHERE total_duration_ms > 0""",
    shared="""SELECT s.*, record, cost_usd, epoch_us(least(end_time, usage_end_time)) - epoch_us(greatest(start_time, usage_start_time)) AS ran
FROM statements s JOIN priced p ON s.warehouse_id = p.warehouse_id AND start_time < usage_end_time AND end_time > usage_start_time
  AND usage_start_time < usage_end_time""",
)
