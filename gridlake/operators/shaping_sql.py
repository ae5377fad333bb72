"""DuckDB statements stating what the chart-shaping queries return with no filters (used by the tests)."""

from gridlake.functions.sqltext import with_views
from gridlake.operators.dashboard_sql import (
    EXPOSURE_TREND_SQL,
    EXECUTIVE_SUMMARY_SQL,
    OUTAGE_CAUSES_SQL,
    REGIONAL_IMPACT_SQL,
)

EXPOSURE_PIVOT_BY_REGION_SQL = with_views(
    """SELECT metric_date,
  MAX(financial_impact_usd) FILTER (WHERE service_region = 'North') AS "North",
  MAX(financial_impact_usd) FILTER (WHERE service_region = 'South') AS "South",
  MAX(financial_impact_usd) FILTER (WHERE service_region = 'Central') AS "Central",
  MAX(financial_impact_usd) FILTER (WHERE service_region = 'West') AS "West"
FROM exposure GROUP BY metric_date ORDER BY metric_date""",
    exposure=EXPOSURE_TREND_SQL,
)

CAUSE_SHARE_SQL = with_views(
    """SELECT CAST(row_number() OVER (ORDER BY financial_impact_usd DESC, cause ASC NULLS LAST) AS INTEGER) AS rank,
  cause, financial_impact_usd,
  CAST(financial_impact_usd AS DOUBLE) / greatest(CAST(SUM(financial_impact_usd) OVER () AS DOUBLE), 1.0) * 100 AS share_pct
FROM causes ORDER BY rank""",
    causes=OUTAGE_CAUSES_SQL,
)

REGION_BAR_SCALE_SQL = with_views(
    """SELECT service_region, financial_impact_usd,
  CASE WHEN m <> 0 THEN greatest(8.0, CAST(financial_impact_usd AS DOUBLE) / m * 100) END AS bar_pct
FROM (SELECT *, CAST(MAX(financial_impact_usd) OVER () AS DOUBLE) AS m FROM regional)""",
    regional=REGIONAL_IMPACT_SQL,
)

REGIONAL_IMPACT_BY_MEASURE_SQL = with_views(
    """SELECT CAST(row_number() OVER (ORDER BY financial_impact_usd DESC NULLS LAST, service_region ASC NULLS LAST) AS INTEGER) AS rank,
  service_region, customers_affected, financial_impact_usd, reliability_score
FROM regional ORDER BY rank""",
    regional=REGIONAL_IMPACT_SQL,
)

HEADLINE_INSIGHT_SQL = with_views(
    """SELECT c.cause AS top_cause, c.financial_impact_usd AS top_cause_impact_usd,
  CAST(ct.total AS DECIMAL(35,0)) AS total_cause_impact_usd,
  CAST(round(CAST(c.financial_impact_usd AS DOUBLE) / greatest(CAST(ct.total AS DOUBLE), 1.0) * 100) AS BIGINT) AS top_cause_share_pct,
  r.service_region AS top_region,
  CAST(round(CAST(r.financial_impact_usd AS DOUBLE) / greatest(CAST(rt.total AS DOUBLE), 1.0) * 100) AS BIGINT) AS top_region_share_pct,
  round(abs(CAST(s.reliability_score AS DOUBLE) - 99.0), 1) AS reliability_gap,
  CASE WHEN s.reliability_score IS NULL THEN NULL WHEN s.reliability_score < 99 THEN 'below' ELSE 'above' END AS gap_direction
FROM summary s
LEFT JOIN (SELECT * FROM causes ORDER BY financial_impact_usd DESC, cause ASC NULLS LAST LIMIT 1) c ON true
LEFT JOIN (SELECT SUM(financial_impact_usd) AS total FROM causes) ct ON true
LEFT JOIN (SELECT * FROM regional ORDER BY financial_impact_usd DESC, service_region ASC NULLS LAST LIMIT 1) r ON true
LEFT JOIN (SELECT SUM(financial_impact_usd) AS total FROM regional) rt ON true""",
    causes=OUTAGE_CAUSES_SQL,
    regional=REGIONAL_IMPACT_SQL,
    summary=EXECUTIVE_SUMMARY_SQL,
)
