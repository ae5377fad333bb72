"""Things that run at the same time, capacity in force, and percentiles from stored summaries."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from gridlake import queries as q
from gridlake.functions.periods import in_force
from gridlake.operators import concurrency, concurrency_sql, latency_summaries, quality
from tests.duck import assert_same, connect
from tests.rows import T0, asset, frame, outage, reading

CASES = [
    (q.customers_out_peak, concurrency_sql.CUSTOMERS_OUT_PEAK_SQL),
    (q.overload_before_outage, concurrency_sql.OVERLOAD_BEFORE_OUTAGE_SQL),
    (q.capacity_history_overloads, concurrency_sql.CAPACITY_HISTORY_OVERLOADS_SQL),
    (q.statement_cost, concurrency_sql.STATEMENT_COST_SQL),
]
MIDNIGHT = datetime(2026, 7, 16)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, odd_dir, query, sql):
    for folder in (odd_dir, mid_dir):
        assert_same(query(spark, folder), connect(folder), sql)


def test_periods_of_a_busy_key_equal_a_plain_comparison(spark):
    # One key holds most rows; periods overlap, are empty, open, or have no start.
    rows = [("busy" if n % 5 else "quiet", n, T0 + timedelta(hours=7 * n)) for n in range(60)] + [(None, 98, T0), ("busy", 99, None)]
    limits = [(0, 50), (24, 24), (30, None), (None, 90), (36, 300), (-10**5, 12)]
    hour = lambda h: None if h is None else T0 + timedelta(hours=h)
    periods = [(k, i, hour(a), hour(b)) for k in ("busy", "quiet", "absent", None) for i, (a, b) in enumerate(limits)]
    found = in_force(
        spark.createDataFrame(rows, "k string, n int, at timestamp"),
        spark.createDataFrame(periods, "k string, i int, a timestamp, b timestamp"), ["k"], "at", "a", "b",
    )
    holds = lambda t, a, b: t is not None and a is not None and a <= t and (b is None or t < b)
    want = Counter((n, i) for k, n, t in rows for p, i, a, b in periods if k is not None and k == p and holds(t, a, b))
    assert Counter((r.n, r.i) for r in found.collect()) == want


def test_outages_past_midnight_count_on_both_days(spark):
    rows = [
        outage(outage_id="a", outage_start=MIDNIGHT - timedelta(minutes=30), duration_minutes=60, customers_affected=10),
        outage(outage_id="a", outage_start=MIDNIGHT - timedelta(minutes=30), duration_minutes=60, customers_affected=10, batch_id="again"),
        outage(outage_id="b", outage_start=MIDNIGHT + timedelta(minutes=30), duration_minutes=5, customers_affected=10),
        outage(outage_id="c", outage_start=MIDNIGHT - timedelta(minutes=10), duration_minutes=10, customers_affected=5),
    ]
    found = concurrency.customers_out_peak(quality.silver(frame(spark, "outage_events", rows), "outage_events"))
    got = sorted((r.outage_date.day, r.peak_customers_out, r.peak_at, r.outages_at_peak) for r in found.collect())
    assert got == [(15, 15, MIDNIGHT - timedelta(minutes=10), 2), (16, 10, MIDNIGHT, 1)]


def test_capacity_in_force_when_the_reading_was_taken(spark):
    day = timedelta(days=1)
    versions = [
        asset(capacity_mw=Decimal(20), ingest_ts=None), asset(capacity_mw=Decimal(4), ingest_ts=T0),
        asset(capacity_mw=Decimal(4), ingest_ts=T0), asset(asset_id="A2", ingest_ts=T0 + day),
    ]
    rows = [
        reading(reading_ts=T0 - day, capacity_mw=None), reading(reading_ts=T0), reading(reading_ts=T0 + day, capacity_mw=Decimal(5)),
        reading(asset_id="A2"), reading(reading_ts=None), reading(demand_mw=Decimal(-1)),
    ]
    history = concurrency.asset_history(quality.validated(frame(spark, "grid_assets", versions), "grid_assets"))
    found = concurrency.capacity_history_overloads(frame(spark, "meter_readings", rows), history).collect()
    assert [tuple(r) for r in found] == [("A1", 3, 1, 1, 2, Decimal("125.00"))]


def _percentile(values: list[int], p: int) -> int:
    return sorted(values)[math.ceil(len(values) * p / 100) - 1]


def test_trend_lies_between_the_neighbouring_percentiles(spark, mid_dir, odd_dir):
    for folder in (odd_dir, mid_dir):
        stored = connect(folder).execute(
            "SELECT compute.warehouse_id, CAST(start_time AS DATE), total_duration_ms FROM query_history"
            " WHERE compute.warehouse_id IS NOT NULL AND total_duration_ms IS NOT NULL AND start_time IS NOT NULL"
        ).fetchall()
        days = defaultdict(list)
        for warehouse, day, duration in stored:
            days[warehouse, day].append(duration)
        found = q.query_latency_trend(spark, folder).collect()
        assert {(r.warehouse_id, r.day) for r in found} == set(days) and len(found) == len(days)
        for r in found:
            window = [d for back in range(7) for d in days.get((r.warehouse_id, r.day - timedelta(days=back)), [])]
            assert r.statements_7d == len(window)
            assert _percentile(window, 94) / 1000 - 0.00501 <= r.p95_s <= _percentile(window, 96) / 1000 + 0.00501


def test_days_stored_one_by_one_or_again_give_the_same_trend(spark, scratch):
    # Made-up statements: 30,000 a day, far more than a summary keeps.
    history = spark.range(90_000).selectExpr(
        "cast(id as string) as statement_id", "timestamp'2026-07-01' + make_dt_interval(cast(id % 3 as int)) as start_time",
        "id * 7919 % 90000 as total_duration_ms", "struct('WAREHOUSE' as type, 'w' as warehouse_id) as compute",
    )
    path = f"{scratch}/days"
    assert latency_summaries.stored_days(spark, path).count() == 0
    for day in (1, 2, 3, 2):
        latency_summaries.store_days(history.where(f"day(start_time) = {day}"), path)
    found = {r.day.day: r for r in latency_summaries.latency_trend(latency_summaries.stored_days(spark, path)).collect()}
    assert [found[d].statements_7d for d in (1, 2, 3)] == [30_000, 60_000, 90_000]
    assert all(84.6 <= r.p95_s <= 86.4 for r in found.values())
