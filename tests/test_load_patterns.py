"""Load patterns, the trend before the heat wave, and rows that landed more than once."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from gridlake import queries as q
from gridlake.operators import causal, gold, quality, repeats
from tests.duck import connect
from tests.rows import T0, frame, outage, reading


def test_trend_before_the_heat_wave_equals_least_squares(spark):
    # Made-up scorecard: the gap between the regions grows, one date is missing.
    days, gaps = [0, 1, 2, 4, 5], [100.0, 130.0, 110.0, 190.0, 180.0]
    start = date(2026, 7, 1)
    rows = [(start + timedelta(days=d), region, Decimal(int(cost)), Decimal(0)) for d, gap in zip(days, gaps) for region, cost in (("West", 500 + gap), (None, 500))]
    rows.append((start + timedelta(days=6), "West", Decimal(9999), Decimal(0)))  # no other region on this date
    kpis = spark.createDataFrame(rows, "metric_date date, service_region string, restoration_cost_usd decimal(16,2), lost_revenue_usd decimal(16,2)")
    found = causal.pretrend(kpis).first()
    slope, level = np.polyfit(days, gaps, 1)
    rest = np.array(gaps) - level - slope * np.array(days)
    error = np.sqrt((rest**2).sum() / 3 / ((np.array(days) - np.mean(days)) ** 2).sum())
    assert found.days == 5
    assert [found.slope_usd_per_day, found.std_error, found.t_statistic] == pytest.approx([slope, error, slope / error])
    assert 0 < found.p_value < 0.1
    few = causal.pretrend(kpis.where("metric_date < '2026-07-03'")).first()
    assert tuple(few) == (2, None, None, None, None)


def test_rows_landed_twice_are_counted_once(spark):
    readings = frame(spark, "meter_readings", [reading(), reading(_source_file="f2"), reading(demand_mw=Decimal(7))])
    outages = frame(spark, "outage_events", [outage(), outage(batch_id="later"), outage(outage_id="O2", duration_minutes=10)])
    once = {feed: repeats.counted_once(rows, feed) for feed, rows in (("meter_readings", readings), ("outage_events", outages))}
    landed = gold.executive_kpis(quality.silver(readings, "meter_readings"), quality.silver(outages, "outage_events"))
    found = repeats.repeat_audit(landed, gold.executive_kpis(*once.values()), once["meter_readings"]).collect()
    assert [tuple(r) for r in found] == [
        (T0.date(), "West", 1, 1, 3000, Decimal("1500.00"), Decimal("99.86"), Decimal("99.92")),
    ]


def test_audit_has_every_scorecard_row(spark, odd_dir):
    audit = q.scorecard_repeat_audit(spark, odd_dir).collect()
    assert len(audit) == q.gold_executive_kpis(spark, odd_dir).count()
    assert all(r.corrected_reliability_score >= r.reliability_score for r in audit)
    assert sum(r.repeated_readings for r in audit) > 0
