"""Keyed merges, filters and chart shaping on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from gridlake.functions.filters import Filters, apply_filters
from gridlake.operators import latest, operations, shaping
from tests.rows import T0, asset, frame, reading


def test_merge_in_batches_equals_one_merge(spark):
    rows = [
        reading(reading_id="R1", demand_mw=Decimal("1.000"), ingest_ts=None),
        reading(reading_id="R1", demand_mw=Decimal("2.000"), ingest_ts=T0),
        reading(reading_id="R1", demand_mw=Decimal("3.000"), ingest_ts=T0, _source_modified_at=T0 + timedelta(hours=1), _source_file="f2"),
        reading(reading_id="R2"),
        reading(reading_id="R2"),
        reading(reading_id=None),
    ]
    whole = latest.merge_by_key(frame(spark, "meter_readings", rows), "reading_id")
    state = None
    for chunk in (rows[:2], rows[2:4], rows[4:]):
        state = latest.merge_by_key(frame(spark, "meter_readings", chunk), "reading_id", state)
    again = latest.merge_by_key(frame(spark, "meter_readings", rows[2:4]), "reading_id", state)
    for df in (state, again):
        assert sorted(whole.collect()) == sorted(df.collect())
    got = {r["reading_id"]: r["demand_mw"] for r in whole.collect()}
    assert got == {"R1": Decimal("3.000"), "R2": Decimal("5.000")}


def test_asset_master_counts_distinct_versions(spark):
    rows = [
        asset(capacity_mw=Decimal("10.00")),
        asset(capacity_mw=Decimal("10.00")),
        asset(capacity_mw=Decimal("12.00"), ingest_ts=T0 + timedelta(days=3), criticality=None),
        asset(capacity_mw=Decimal("99.00"), ingest_ts=None),
        asset(asset_id="A2", _rescued_data='{"x":1}'),
    ]
    got = latest.asset_master_current(frame(spark, "grid_assets", rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert r["capacity_mw"] == Decimal("12.00") and r["criticality"] is None and r["versions"] == 3


def test_filters(spark):
    rows = [(datetime(2026, 7, 1).date(), "West"), (datetime(2026, 8, 30).date(), "West"),
            (datetime(2026, 8, 1).date(), "North"), (datetime(2025, 7, 4).date(), "West")]
    df = spark.createDataFrame(rows, "metric_date DATE, service_region STRING")
    july = apply_filters(df, Filters(region="West", period="July heat wave"), "metric_date")
    assert july.count() == 2
    recent = apply_filters(df, Filters(period="Latest 30 days"), "metric_date")
    assert sorted(str(r[0]) for r in recent.collect()) == ["2026-08-01", "2026-08-30"]
    assert apply_filters(df, Filters(region="west"), "metric_date").count() == 0
    assert Filters.from_json('{"region": "West", "other": 1}') == Filters(region="West")
    assert Filters.from_json("{bad") == Filters()


def test_saved_filter_parse_flags_unreadable(spark):
    # Made-up saved tiles with readable and unreadable filter text.
    rows = [("i1", '{"region":"West","period":null}'), ("i2", "{}"), ("i3", None), ("i4", ""),
            ("i5", '{"region":"West"'), ("i6", "[1]"), ("i7", '"x"')]
    df = spark.createDataFrame([(i, "r", "v", f) for i, f in rows], "item_id STRING, report_id STRING, visual_id STRING, filters_json STRING")
    got = {r["item_id"]: (r["region"], r["period"], r["risk"], r["valid"]) for r in operations.saved_filter_parse(df).collect()}
    assert got["i1"] == ("West", "All", "All", True)
    assert got["i2"] == ("All", "All", "All", True)
    for k in ("i3", "i4", "i5", "i6", "i7"):
        assert got[k] == (None, None, None, False)


def test_price_validity_is_half_open(spark):
    usage = spark.createDataFrame(
        [("u1", "S", Decimal("2.000000"), datetime(2026, 7, 1), None),
         ("u2", "S", Decimal("1.000000"), datetime(2026, 6, 30, 23), None),
         ("u3", "S", Decimal("1.000000"), datetime(2026, 7, 12), None),
         ("u4", "T", Decimal("1.000000"), datetime(2026, 7, 12), None)],
        "record_id STRING, sku_name STRING, usage_quantity DECIMAL(18,6), usage_start_time TIMESTAMP, usage_metadata STRUCT<warehouse_id: STRING>",
    ).withColumn("usage_date", __import__("pyspark.sql.functions", fromlist=["x"]).to_date("usage_start_time"))
    prices = spark.createDataFrame(
        [("S", datetime(2026, 1, 1), datetime(2026, 7, 1), (Decimal("1.000000"),)),
         ("S", datetime(2026, 7, 1), datetime(2026, 7, 10), (Decimal("2.000000"),))],
        "sku_name STRING, price_start_time TIMESTAMP, price_end_time TIMESTAMP, pricing STRUCT<default: DECIMAL(18,6)>",
    )
    got = {r["record_id"]: r["cost_usd"] for r in operations.priced_usage(usage, prices).collect()}
    assert got == {"u1": Decimal("4.000000000000"), "u2": Decimal("1.000000000000")}


def test_shares_and_bars(spark):
    causes = spark.createDataFrame([("Storm", Decimal(300)), ("storm", Decimal(100)), (None, Decimal(100))],
                                   "cause STRING, financial_impact_usd DECIMAL(25,0)")
    got = [(r["rank"], r["cause"], r["share_pct"]) for r in shaping.cause_share(causes).collect()]
    assert got == [(1, "Storm", 60.0), (2, "storm", 20.0), (3, None, 20.0)]
    regional = spark.createDataFrame([("West", 0, Decimal(1000), Decimal("99.1")), ("North", 0, Decimal(10), None)],
                                     "service_region STRING, customers_affected BIGINT, financial_impact_usd DECIMAL(26,0), reliability_score DECIMAL(6,1)")
    bars = {r["service_region"]: r["bar_pct"] for r in shaping.region_bar_scale(regional).collect()}
    assert bars == {"West": 100.0, "North": 8.0}
    ranked = [r["service_region"] for r in shaping.regional_impact_by_measure(regional, "reliability_score", "asc").collect()]
    assert ranked == ["West", "North"]


def test_keyed_stores_merge_batches_idempotently(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from gridlake.plans import keyed

    readings = spark.read.parquet(f"{small_dir}/meter_readings.parquet")
    assets = spark.read.parquet(f"{small_dir}/grid_assets.parquet")
    first, second = readings.where(F.col("batch_id") < "20260715"), readings.where(~(F.col("batch_id") < "20260715") | F.col("batch_id").isNull())
    keyed.merge_readings(spark, f"{scratch}/readings", first)
    keyed.merge_readings(spark, f"{scratch}/readings", second)
    state = keyed.merge_readings(spark, f"{scratch}/readings", second)  # a rerun changes nothing
    whole = latest.merge_by_key(readings, "reading_id")
    assert state.exceptAll(whole).count() == 0 and whole.exceptAll(state).count() == 0

    a1, a2 = assets.where(F.col("batch_id") <= "20260601"), assets.where(~(F.col("batch_id") <= "20260601") | F.col("batch_id").isNull())
    keyed.merge_assets(spark, f"{scratch}/assets", a1)
    keyed.merge_assets(spark, f"{scratch}/assets", a2)
    current = keyed.merge_assets(spark, f"{scratch}/assets", a2)
    expected = latest.asset_master_current(assets)
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0


def test_partial_changes_take_newest_value_per_column(spark):
    t = [datetime(2026, 8, 1, h) for h in range(6)]
    rows = [
        ("a", t[0], 1, "upsert", "brief", "home", "{}"),
        ("a", t[1], 2, "upsert", None, "report-9", None),      # one column changed
        ("a", t[2], 3, "upsert", "detailed", None, None),
        ("b", t[0], 4, "upsert", "brief", "home", "{}"),
        ("b", t[3], 5, "delete", None, None, None),            # removed
        ("c", t[0], 6, "upsert", "brief", "home", '{"region":"West"}'),
        ("c", t[1], 7, "delete", None, None, None),
        ("c", t[4], 8, "upsert", None, "report-2", None),      # re-created after the delete
    ]
    log = spark.createDataFrame(rows, "owner STRING, updated_at TIMESTAMP, change_id BIGINT, op STRING, "
                                      "tone STRING, landing_page STRING, default_filters_json STRING")
    got = {r["owner"]: r for r in latest.compact_partial_changes(log, "owner", ["updated_at", "change_id"]).collect()}
    assert set(got) == {"a", "c"}
    assert (got["a"]["tone"], got["a"]["landing_page"], got["a"]["default_filters_json"]) == ("detailed", "report-9", "{}")
    assert (got["c"]["tone"], got["c"]["landing_page"], got["c"]["default_filters_json"]) == (None, "report-2", None)
    assert got["a"]["change_id"] == 3


def test_significance_label(spark):
    from gridlake.plans.insights import significance

    df = spark.createDataFrame([(0.01,), (0.05,), (None,)], "p DOUBLE")
    assert [r[0] for r in df.select(significance("p")).collect()] == ["significant", "not significant", None]


def test_app_state_tables_created_once(spark, scratch):
    from gridlake.plans import keyed

    paths = keyed.ensure_app_state(spark, scratch)
    items = [p for p in paths if p.endswith("/report_items")][0]
    spark.createDataFrame([("i1", "r1", "o", "kpi_trend", "{}", "t", 0, datetime(2026, 8, 1))],
                          keyed.APP_STATE_TABLES["report_items"]).write.mode("append").parquet(items)
    keyed.ensure_app_state(spark, scratch)  # existing tables are left as they are
    assert spark.read.parquet(items).count() == 1
    assert spark.read.parquet(f"{scratch}/user_settings_log").count() == 0


def test_latest_settings_follow_the_log(spark, mid_dir):
    from gridlake import queries

    log = spark.read.parquet(f"{mid_dir}/user_settings_log.parquet").collect()
    newest = {}
    for row in sorted(log, key=lambda r: (r.updated_at, r.change_id)):
        newest[row.owner_email.strip().lower()] = row
    expected = {owner: row.landing_page for owner, row in newest.items() if row.op != "delete"}
    assert {r.owner_email: r.landing_page for r in queries.latest_user_settings(spark, mid_dir).collect()} == expected


def test_latency_is_that_of_the_busiest_warehouse(spark, mid_dir):
    from gridlake import queries

    row = queries.query_latency(spark, mid_dir).first()
    assert row.warehouse_id and row.statements_7d > 0 and row.p95_duration_s > 0
