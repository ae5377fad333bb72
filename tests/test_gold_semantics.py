"""Gold tables on small rows: grain, overload edge, score rounding and bands, join sides."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from gridlake.operators import gold, quality
from tests.rows import asset, frame, outage, reading, weather


def _silver(spark, feed, rows):
    return quality.silver(frame(spark, feed, rows), feed)


def test_overload_counts_exactly_100(spark):
    r = _silver(spark, "meter_readings", [
        reading(demand_mw=Decimal("10.000"), capacity_mw=Decimal("10.00")),
        reading(demand_mw=Decimal("9.999"), capacity_mw=Decimal("10.00")),
    ])
    o = _silver(spark, "outage_events", [])
    row = gold.executive_kpis(r, o).first()
    assert row["overload_readings"] == 1
    assert row["outage_count"] == 0 and row["reliability_score"] == Decimal("100.00")


def test_outage_day_without_readings(spark):
    r = _silver(spark, "meter_readings", [reading()])
    o = _silver(spark, "outage_events", [outage(outage_start=datetime(2026, 7, 20, 3, 0))])
    kpis = gold.executive_kpis(r, o).collect()
    assert [k["outage_count"] for k in kpis] == [0]
    causes = gold.outage_root_cause(o).collect()
    assert len(causes) == 1 and str(causes[0]["outage_date"]) == "2026-07-20"


def test_reliability_floor_and_customer_minutes(spark):
    r = _silver(spark, "meter_readings", [reading()])
    o = _silver(spark, "outage_events", [outage(duration_minutes=1000, customers_affected=10000)])
    row = gold.executive_kpis(r, o).first()
    assert row["customer_minutes_interrupted"] == 10_000_000
    assert row["reliability_score"] == Decimal("0.00")


def test_load_weather_needs_both_sides(spark):
    r = _silver(spark, "meter_readings", [reading(), reading(service_region="North")])
    w = _silver(spark, "weather_hourly", [weather(alert_level="Warning"), weather(alert_level="Normal")])
    rows = gold.load_weather(r, w).collect()
    assert [(x["service_region"], x["weather_warning"]) for x in rows] == [("West", 1)]


def test_risk_score_band_uses_unrounded_score(spark):
    # peak 100% -> 35; 40 overloads -> 24; 20 outages -> 14; impact capped 15; Critical 5 -> 93 (Critical).
    a = quality.validated(frame(spark, "grid_assets", [asset(criticality="Critical")]), "grid_assets", "2026-08-31")
    r = _silver(spark, "meter_readings", [reading(demand_mw=Decimal("10.000")) for _ in range(40)])
    o = _silver(spark, "outage_events", [outage(restoration_cost_usd=Decimal("100000.00")) for _ in range(20)])
    row = gold.feeder_risk(a, r, o).first()
    assert row["risk_score"] == Decimal("93.00") and row["risk_band"] == "Critical"
    assert row["overload_hours"] == 40 and row["outage_count"] == 20
    assert row["asset_age_years"] == 26


def test_risk_band_edge_just_under_limit(spark):
    # One overloaded reading at 241.13%: 0.35 * 241.13 + 0.6 = 84.9955 -> stored 85.00,
    # while the band comes from the unrounded score: High.
    a = quality.validated(frame(spark, "grid_assets", [asset(criticality="Standard")]), "grid_assets", "2026-08-31")
    r = _silver(spark, "meter_readings", [reading(demand_mw=Decimal("24.113"), capacity_mw=Decimal("10.00"))])
    o = _silver(spark, "outage_events", [])
    row = gold.feeder_risk(a, r, o).first()
    assert row["risk_score"] == Decimal("85.00")
    assert row["risk_band"] == "High"


def test_asset_without_readings_is_not_ranked(spark):
    a = quality.validated(frame(spark, "grid_assets", [asset(), asset(asset_id="A2")]), "grid_assets", "2026-08-31")
    r = _silver(spark, "meter_readings", [reading()])
    o = _silver(spark, "outage_events", [])
    assert [x["asset_id"] for x in gold.feeder_risk(a, r, o).collect()] == ["A1"]


def test_gold_columns_documented():
    assert sum(len(c) for c in gold.GOLD_COMMENTS.values()) == 46
    assert all(text.strip() for c in gold.GOLD_COMMENTS.values() for text in c.values())
