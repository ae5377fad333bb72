"""DuckDB statements stating what the validation operators return (used by the tests).

They are written from the rule definitions directly, independent of the Spark code,
over views named like the stored tables.
"""

from gridlake.functions.sqltext import round_ratio, scaled, utc_date, with_views

_PCT_HUNDREDTHS = round_ratio(
    "1000 * CAST(demand_mw * 1000 AS HUGEINT)",
    "CAST(capacity_mw * 100 AS HUGEINT)",
)

READINGS_VALID = """_rescued_data IS NULL AND reading_id IS NOT NULL AND asset_id IS NOT NULL
  AND demand_mw >= 0 AND voltage_kv BETWEEN 10 AND 16 AND frequency_hz BETWEEN 58 AND 61
  AND capacity_mw > 0"""
OUTAGES_VALID = """_rescued_data IS NULL AND outage_id IS NOT NULL AND asset_id IS NOT NULL
  AND duration_minutes > 0 AND customers_affected > 0"""
ASSETS_VALID = "_rescued_data IS NULL AND asset_id IS NOT NULL AND capacity_mw > 0"
WEATHER_VALID = "_rescued_data IS NULL AND weather_ts IS NOT NULL AND temperature_f BETWEEN -40 AND 130"

SILVER_METER_READINGS_SQL = f"""SELECT reading_id, asset_id, reading_ts, {utc_date('reading_ts')} AS reading_date,
  service_region, asset_type, capacity_mw, demand_mw,
  {scaled(_PCT_HUNDREDTHS, 2, 8)} AS capacity_utilization_pct,
  voltage_kv, frequency_hz, outage_flag, batch_id, _source_file
FROM meter_readings
WHERE {READINGS_VALID}"""

SILVER_OUTAGE_EVENTS_SQL = f"""SELECT outage_id, asset_id, outage_start, {utc_date('outage_start')} AS outage_date,
  service_region, asset_type, criticality, duration_minutes, customers_affected, cause,
  restoration_cost_usd, lost_revenue_usd, severity, batch_id, _source_file
FROM outage_events
WHERE {OUTAGES_VALID}"""

SILVER_WEATHER_HOURLY_SQL = f"""SELECT weather_ts, {utc_date('weather_ts')} AS weather_date, service_region,
  temperature_f, wind_mph, condition, alert_level, batch_id, _source_file
FROM weather_hourly
WHERE {WEATHER_VALID}"""

# Asset ages are measured at the date of the newest landed asset file.
ASSETS_AS_OF_SQL = f"SELECT {utc_date('MAX(_source_modified_at)')} AS as_of FROM grid_assets"

SILVER_GRID_ASSETS_SQL = f"""SELECT asset_id, asset_type, service_region, capacity_mw, criticality, commissioned_year,
  CAST(year((SELECT as_of FROM ({ASSETS_AS_OF_SQL}))) - commissioned_year AS INTEGER) AS asset_age_years,
  ingest_ts, batch_id, _source_file
FROM grid_assets
WHERE {ASSETS_VALID}"""

_METRIC_RULES = {
    "grid_assets": [
        ("valid_asset_id", "asset_id IS NOT NULL"),
        ("valid_capacity", "capacity_mw > 0"),
        ("parsed_asset_record", "_rescued_data IS NULL"),
    ],
    "meter_readings": [
        ("valid_reading_id", "reading_id IS NOT NULL"),
        ("valid_asset_reference", "asset_id IS NOT NULL"),
        ("valid_demand", "demand_mw >= 0"),
        ("valid_voltage", "voltage_kv BETWEEN 10 AND 16"),
        ("valid_frequency", "frequency_hz BETWEEN 58 AND 61"),
        ("valid_reading_capacity", "capacity_mw > 0"),
        ("parsed_meter_record", "_rescued_data IS NULL"),
    ],
    "outage_events": [
        ("valid_outage_id", "outage_id IS NOT NULL"),
        ("valid_outage_asset", "asset_id IS NOT NULL"),
        ("positive_duration", "duration_minutes > 0"),
        ("positive_customer_impact", "customers_affected > 0"),
        ("parsed_outage_record", "_rescued_data IS NULL"),
    ],
    "weather_hourly": [
        ("valid_weather_timestamp", "weather_ts IS NOT NULL"),
        ("plausible_temperature", "temperature_f BETWEEN -40 AND 130"),
        ("parsed_weather_record", "_rescued_data IS NULL"),
    ],
}

DQ_EXPECTATION_METRICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, '{rule}' AS rule, "
    f"CAST(COUNT(*) FILTER (WHERE NOT coalesce({cond}, false)) AS BIGINT) AS failed_rows, "
    f"CAST(COUNT(*) AS BIGINT) AS total_rows FROM {feed}"
    for feed, rules in _METRIC_RULES.items()
    for rule, cond in rules
)

_VALID = {
    "grid_assets": ASSETS_VALID,
    "meter_readings": READINGS_VALID,
    "outage_events": OUTAGES_VALID,
    "weather_hourly": WEATHER_VALID,
}

CONSERVATION_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, CAST(COUNT(*) AS BIGINT) AS bronze_rows,
  CAST(COUNT(*) FILTER (WHERE coalesce({cond.replace(chr(10), ' ')}, false)) AS BIGINT) AS silver_rows,
  CAST(COUNT(*) FILTER (WHERE NOT coalesce({cond.replace(chr(10), ' ')}, false)) AS BIGINT) AS quarantine_rows,
  true AS balanced
FROM {feed}"""
    for feed, cond in _VALID.items()
)

SILVER_VIEWS = {
    "silver_meter_readings": SILVER_METER_READINGS_SQL,
    "silver_outage_events": SILVER_OUTAGE_EVENTS_SQL,
    "silver_weather_hourly": SILVER_WEATHER_HOURLY_SQL,
}


def over_silver(body: str, *names: str) -> str:
    """``body`` with the named silver results defined in front of it."""
    return with_views(body, **{n: SILVER_VIEWS[n] for n in names})

# Newest version per key: latest ingest_ts (missing = oldest), then latest landing time,
# then greatest file name; exact repeats are one version.
_VERSION_ORDER = "ingest_ts IS NOT NULL DESC, ingest_ts DESC, _source_modified_at DESC, _source_file DESC"

ASSET_MASTER_CURRENT_SQL = f"""SELECT asset_id, asset_type, service_region, capacity_mw, criticality, commissioned_year,
  batch_id, ingest_ts AS valid_from, CAST(versions AS BIGINT) AS versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY {_VERSION_ORDER},
      asset_type DESC, service_region DESC, capacity_mw DESC, criticality DESC,
      commissioned_year DESC, batch_id DESC, source_system DESC) AS rn,
    COUNT(*) OVER (PARTITION BY asset_id) AS versions
  FROM (SELECT DISTINCT * FROM grid_assets WHERE asset_id IS NOT NULL AND _rescued_data IS NULL)
) WHERE rn = 1"""

MERGE_READINGS_BY_ID_SQL = f"""SELECT reading_id, asset_id, reading_ts, service_region, asset_type, capacity_mw,
  demand_mw, voltage_kv, frequency_hz, outage_flag, ingest_ts, source_system, batch_id, _rescued_data,
  _source_file, _source_modified_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY {_VERSION_ORDER},
      asset_id DESC, reading_ts DESC, service_region DESC, asset_type DESC, capacity_mw DESC,
      demand_mw DESC, voltage_kv DESC, frequency_hz DESC, outage_flag DESC, source_system DESC,
      batch_id DESC, _rescued_data DESC) AS rn
  FROM meter_readings WHERE reading_id IS NOT NULL
) WHERE rn = 1"""

_REASONS = {
    "grid_assets": """CASE WHEN _rescued_data IS NOT NULL THEN 'SCHEMA_OR_PARSE_ERROR'
  WHEN asset_id IS NULL THEN 'MISSING_ASSET_ID'
  WHEN capacity_mw IS NULL OR capacity_mw <= 0 THEN 'INVALID_CAPACITY' END""",
    "meter_readings": """CASE WHEN _rescued_data IS NOT NULL THEN 'SCHEMA_OR_PARSE_ERROR'
  WHEN reading_id IS NULL THEN 'MISSING_READING_ID'
  WHEN asset_id IS NULL THEN 'MISSING_ASSET_ID'
  WHEN demand_mw IS NULL THEN 'MISSING_DEMAND'
  WHEN demand_mw < 0 THEN 'NEGATIVE_DEMAND'
  WHEN voltage_kv IS NULL THEN 'MISSING_VOLTAGE'
  WHEN voltage_kv NOT BETWEEN 10 AND 16 THEN 'INVALID_VOLTAGE'
  WHEN frequency_hz IS NULL THEN 'MISSING_FREQUENCY'
  WHEN frequency_hz NOT BETWEEN 58 AND 61 THEN 'INVALID_FREQUENCY'
  WHEN capacity_mw IS NULL OR capacity_mw <= 0 THEN 'INVALID_CAPACITY' END""",
    "outage_events": """CASE WHEN _rescued_data IS NOT NULL THEN 'SCHEMA_OR_PARSE_ERROR'
  WHEN outage_id IS NULL THEN 'MISSING_OUTAGE_ID'
  WHEN asset_id IS NULL THEN 'MISSING_ASSET_ID'
  WHEN duration_minutes IS NULL THEN 'MISSING_DURATION'
  WHEN duration_minutes <= 0 THEN 'INVALID_DURATION'
  WHEN customers_affected IS NULL THEN 'MISSING_CUSTOMER_IMPACT'
  WHEN customers_affected <= 0 THEN 'INVALID_CUSTOMER_IMPACT' END""",
    "weather_hourly": """CASE WHEN _rescued_data IS NOT NULL THEN 'SCHEMA_OR_PARSE_ERROR'
  WHEN weather_ts IS NULL THEN 'MISSING_WEATHER_TS'
  WHEN temperature_f IS NULL THEN 'MISSING_TEMPERATURE'
  WHEN temperature_f NOT BETWEEN -40 AND 130 THEN 'INVALID_TEMPERATURE' END""",
}

QUARANTINE_REASON_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, reason AS quarantine_reason, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT {case} AS reason FROM {feed}) WHERE reason IS NOT NULL GROUP BY reason"""
    for feed, case in _REASONS.items()
)

LATE_READING_SUMMARY_SQL = f"""SELECT batch_id, CAST(COUNT(*) AS BIGINT) AS readings,
  CAST(COUNT(*) FILTER (WHERE days_late > 1) AS BIGINT) AS late_readings,
  CAST(MAX(CASE WHEN days_late > 1 THEN days_late END) AS INTEGER) AS max_days_late,
  CAST(COUNT(DISTINCT CASE WHEN days_late > 1 THEN reading_date END) AS BIGINT) AS days_reopened
FROM (
  SELECT batch_id, {utc_date('reading_ts')} AS reading_date,
    date_diff('day', {utc_date('reading_ts')}, {utc_date('_source_modified_at')}) AS days_late
  FROM meter_readings WHERE {READINGS_VALID}
)
GROUP BY batch_id"""
