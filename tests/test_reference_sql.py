"""Each query with a fixed result equals its DuckDB statement, on two table sets.

The statements are written from the rule and report definitions, independently of
the Spark code; the odd tables add nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from gridlake import queries as q
from gridlake.operators import (
    dashboard_sql,
)
from tests.duck import assert_same, connect


FILTER_SETS = [
    ("West", "Latest 30 days", "All"),
    ("Central", "July heat wave", "All"),
    ("All", "Latest 30 days", "Critical"),
    ("North", "All", "Low"),
    ("west", "All", "All"),
]

FILTERED = [
    (q.executive_summary, lambda r, p, k: dashboard_sql.executive_summary_sql(r, p)),
    (q.regional_impact, lambda r, p, k: dashboard_sql.regional_impact_sql(r, p)),
    (q.kpi_trend, lambda r, p, k: dashboard_sql.kpi_trend_sql(r, p)),
    (q.reliability_trend, lambda r, p, k: dashboard_sql.reliability_trend_sql(r, p)),
    (q.outage_causes, lambda r, p, k: dashboard_sql.outage_causes_sql(r, p)),
    (q.feeder_risk_top, lambda r, p, k: dashboard_sql.feeder_risk_top_sql(r, k)),
]


@pytest.mark.parametrize("filters", FILTER_SETS, ids=["-".join(f) for f in FILTER_SETS])
@pytest.mark.parametrize("query,sql", FILTERED, ids=[c[0].__name__ for c in FILTERED])
def test_filtered_queries_match_reference_sql(spark, odd_dir, query, sql, filters):
    from gridlake.functions.filters import Filters

    region, period, risk = filters
    df = query(spark, odd_dir, Filters(region=region, period=period, risk=risk))
    assert_same(df, connect(odd_dir), sql(region, period, risk))
