"""DuckDB statements stating what the landing, ingestion and refresh jobs produce (used by the tests).

Landed lines are parsed here with DuckDB's JSON functions, independently of the
Spark parser: a line is clean when it is a JSON object whose keys are all declared
and whose non-null values all convert to their declared types.
"""

from gridlake.feeds import FEEDS
from gridlake.functions.sqltext import with_views
from gridlake.operators import gold_sql, quality_sql


def _duck_type(sql_type: str) -> str:
    t = sql_type.upper()
    return "TIMESTAMPTZ" if t == "TIMESTAMP" else t


def parsed_lines_sql(feed: str) -> str:
    """Landed lines of a feed as typed rows with ``_rescued_data`` = 'rescued' when not clean."""
    spec = FEEDS[feed]
    declared = [n for n, _ in spec.declared_columns]
    names = ", ".join(f"'{n}'" for n in declared)
    cols, checks = [], []
    for name, sql_type in spec.declared_columns:
        text = f"json_extract_string(jv, '$.\"{name}\"')"
        cast = f"TRY_CAST({text} AS {_duck_type(sql_type)})"
        cols.append(f"CASE WHEN ok_obj THEN {cast} END AS {name}")
        checks.append(f"({text} IS NULL OR {cast} IS NOT NULL)")
    clean = " AND ".join(checks)
    return f"""SELECT {', '.join(cols)},
  CASE WHEN ok_obj AND len(list_filter(json_keys(jv), lambda k: NOT list_contains([{names}], k))) = 0
            AND {clean} THEN NULL ELSE 'rescued' END AS _rescued_data,
  file_path AS _source_file, line_no AS _line_no, file_modified_at AS _source_modified_at, batch
FROM (
  SELECT *, CASE WHEN ok_obj THEN value END AS jv FROM (
    SELECT *, coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS ok_obj
    FROM landing_lines WHERE feed = '{feed}' AND value IS NOT NULL AND trim(value) <> ''
  )
)"""


def _bronze_union(feed: str) -> str:
    cols = ", ".join(n for n, _ in FEEDS[feed].bronze_columns)
    return f"SELECT {cols} FROM {feed} UNION ALL SELECT {cols} FROM ({parsed_lines_sql(feed)})"


_SILVER_COUNT = {
    "grid_assets": quality_sql.ASSETS_VALID,
    "meter_readings": quality_sql.READINGS_VALID,
    "outage_events": quality_sql.OUTAGES_VALID,
    "weather_hourly": quality_sql.WEATHER_VALID,
}

MEDALLION_FULL_REFRESH_SQL = gold_sql.over_gold(
    "\nUNION ALL\n".join(
        [
            part
            for feed, cond in _SILVER_COUNT.items()
            for part in (
                f"SELECT 'bronze_{feed}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {feed}",
                f"SELECT 'silver_{feed}', CAST(COUNT(*) FILTER (WHERE coalesce({' '.join(cond.split())}, false)) AS BIGINT) FROM {feed}",
                f"SELECT 'quarantine_{feed}', CAST(COUNT(*) FILTER (WHERE NOT coalesce({' '.join(cond.split())}, false)) AS BIGINT) FROM {feed}",
            )
        ]
        + [f"SELECT '{t}', CAST(COUNT(*) AS BIGINT) FROM {t}" for t in gold_sql.GOLD_SQL]
    ),
    *gold_sql.GOLD_SQL,
)

LANDING_EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, batch_id, CAST(COUNT(*) AS BIGINT) AS rows_landed FROM {feed} GROUP BY batch_id"
    for feed in FEEDS
)

# The scorecard over the stored rows plus the landed batch.
LATE_BATCH_KPI_REFRESH_SQL = with_views(
    "SELECT * FROM gold_executive_kpis",
    meter_readings=_bronze_union("meter_readings"),
    outage_events=_bronze_union("outage_events"),
    **{k: v for k, v in gold_sql.GOLD_EXECUTIVE_KPIS_VIEWS.items()},
    gold_executive_kpis=gold_sql.GOLD_EXECUTIVE_KPIS_BODY,
)

NEW_BATCH_INCREMENTAL_SQL = with_views(
    f"""SELECT 'latest_gold_date' AS check_name, strftime(max(metric_date), '%Y-%m-%d') AS check_value FROM gold_executive_kpis
UNION ALL
SELECT 'latest_day_outages', CAST(SUM(outage_count) AS VARCHAR) FROM gold_executive_kpis
  WHERE metric_date = (SELECT max(metric_date) FROM gold_executive_kpis)
UNION ALL
SELECT 'quarantined_meter_rows', CAST(COUNT(*) FILTER (WHERE NOT coalesce({' '.join(quality_sql.READINGS_VALID.split())}, false)) AS VARCHAR)
  FROM meter_readings
UNION ALL
SELECT 'latest_batch_id', max(batch_id) FROM silver_meter_readings""",
    meter_readings=_bronze_union("meter_readings"),
    outage_events=_bronze_union("outage_events"),
    **{k: v for k, v in gold_sql.GOLD_EXECUTIVE_KPIS_VIEWS.items()},
    gold_executive_kpis=gold_sql.GOLD_EXECUTIVE_KPIS_BODY,
)

# Ingestion of one feed's lines: the typed columns and lineage (rescue text and run time aside).
INGEST_SQL = {
    feed: f"SELECT * EXCLUDE (_rescued_data), _rescued_data IS NOT NULL AS rescued FROM ({parsed_lines_sql(feed)})"
    for feed in FEEDS
}
