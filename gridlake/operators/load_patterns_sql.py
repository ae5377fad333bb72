"""DuckDB statements stating what the load pattern reports return (used by the tests)."""

from gridlake.functions.sqltext import with_views
from gridlake.operators.gold_sql import over_gold
from gridlake.operators.quality_sql import SILVER_METER_READINGS_SQL

DEMAND_TEMPERATURE_RESPONSE_SQL = over_gold(
    """SELECT service_region, COUNT(*) AS days,
  CASE WHEN COUNT(DISTINCT x) > 1 AND COUNT(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
  CASE WHEN COUNT(DISTINCT x) > 1 THEN regr_slope(y, x) END AS mw_per_degree
FROM (SELECT service_region, peak_demand_mw::DOUBLE AS y, avg_temperature_f::DOUBLE AS x FROM gold_load_weather)
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY service_region""",
    "gold_load_weather",
)

# An overloaded time begins an episode if the asset's time before it is missing, too long ago or not overloaded.
OVERLOAD_EPISODES_SQL = with_views(
    """SELECT asset_id, MIN(reading_ts) AS started_at, MAX(reading_ts) AS ended_at, COUNT(*) AS reading_times,
  MAX(pct) AS peak_utilization_pct
FROM (SELECT *, count_if(begins) OVER (PARTITION BY asset_id ORDER BY reading_ts) AS episode FROM marked WHERE pct >= 100)
GROUP BY asset_id, episode""",
    silver_meter_readings=SILVER_METER_READINGS_SQL,
    times="""SELECT asset_id, reading_ts, MAX(capacity_utilization_pct) AS pct
FROM silver_meter_readings WHERE reading_ts IS NOT NULL GROUP BY asset_id, reading_ts""",
    marked="""SELECT *, NOT coalesce(lag(pct) OVER w >= 100 AND reading_ts - lag(reading_ts) OVER w <= INTERVAL 60 MINUTE, false) AS begins
FROM times WINDOW w AS (PARTITION BY asset_id ORDER BY reading_ts)""",
)
