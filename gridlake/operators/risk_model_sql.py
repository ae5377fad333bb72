"""DuckDB statement stating the outage-frequency labels of the risk model (used by the tests)."""

from gridlake.operators.gold_sql import over_gold

HIGH_OUTAGE_LABEL_SQL = over_gold(
    """SELECT asset_id, outage_count, m AS fleet_median, CAST(outage_count > m AS INTEGER) AS label
FROM gold_feeder_risk, (SELECT CAST(median(outage_count) AS DOUBLE) AS m FROM gold_feeder_risk)""",
    "gold_feeder_risk",
)
