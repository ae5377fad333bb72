"""Validation rules: one rule list gives silver, quarantine and metrics that agree."""

from __future__ import annotations

from decimal import Decimal

from gridlake.operators import quality
from tests.rows import frame, outage, reading, weather, asset


def _reasons(spark, feed, rows):
    df = frame(spark, feed, rows)
    q = quality.quarantine(df, feed).collect()
    s = quality.silver(df, feed).count()
    return [r["quarantine_reason"] for r in q], s


def test_clean_reading_goes_to_silver(spark):
    reasons, silver = _reasons(spark, "meter_readings", [reading()])
    assert reasons == [] and silver == 1


def test_reading_reasons_in_rule_order(spark):
    rows = [
        reading(demand_mw=Decimal("-5.000")),
        reading(reading_id=None, demand_mw=Decimal("-1.000")),  # two faults: the first rule wins
        reading(demand_mw=None),
        reading(voltage_kv=Decimal("9.999")),
        reading(frequency_hz=Decimal("61.001")),
        reading(capacity_mw=Decimal("0.00")),  # no division error, a reason instead
        reading(capacity_mw=None),
        reading(_rescued_data='{"demand_mw":"oops"}', demand_mw=None),
        reading(voltage_kv=None),
        reading(frequency_hz=None),
        reading(asset_id=None),
    ]
    reasons, silver = _reasons(spark, "meter_readings", rows)
    assert silver == 0
    assert reasons == [
        "NEGATIVE_DEMAND", "MISSING_READING_ID", "MISSING_DEMAND", "INVALID_VOLTAGE", "INVALID_FREQUENCY",
        "INVALID_CAPACITY", "INVALID_CAPACITY", "SCHEMA_OR_PARSE_ERROR", "MISSING_VOLTAGE",
        "MISSING_FREQUENCY", "MISSING_ASSET_ID",
    ]


def test_range_edges_pass(spark):
    rows = [
        reading(voltage_kv=Decimal("10.000"), frequency_hz=Decimal("58.000")),
        reading(voltage_kv=Decimal("16.000"), frequency_hz=Decimal("61.000")),
        reading(demand_mw=Decimal("0.000")),
    ]
    reasons, silver = _reasons(spark, "meter_readings", rows)
    assert reasons == [] and silver == 3


def test_outage_reasons(spark):
    rows = [
        outage(duration_minutes=0),
        outage(customers_affected=0),
        outage(duration_minutes=None),
        outage(customers_affected=None),
        outage(outage_id=None),
    ]
    reasons, silver = _reasons(spark, "outage_events", rows)
    assert silver == 0
    assert reasons == [
        "INVALID_DURATION", "INVALID_CUSTOMER_IMPACT", "MISSING_DURATION", "MISSING_CUSTOMER_IMPACT",
        "MISSING_OUTAGE_ID",
    ]


def test_weather_and_asset_reasons(spark):
    w, ws = _reasons(spark, "weather_hourly", [
        weather(temperature_f=Decimal("999.9")), weather(temperature_f=Decimal("-40.0")),
        weather(weather_ts=None), weather(temperature_f=None), weather(temperature_f=Decimal("130.0")),
    ])
    assert ws == 2 and w == ["INVALID_TEMPERATURE", "MISSING_WEATHER_TS", "MISSING_TEMPERATURE"]
    a, as_ = _reasons(spark, "grid_assets", [asset(capacity_mw=Decimal("-1.00")), asset(asset_id=None), asset()])
    assert as_ == 1 and a == ["INVALID_CAPACITY", "MISSING_ASSET_ID"]


def test_utilisation_rounds_half_away_from_zero(spark):
    df = frame(spark, "meter_readings", [reading(demand_mw=Decimal("1.000"), capacity_mw=Decimal("3.00"))])
    row = quality.silver(df, "meter_readings").first()
    assert row["capacity_utilization_pct"] == Decimal("33.33")
    df = frame(spark, "meter_readings", [reading(demand_mw=Decimal("0.001"), capacity_mw=Decimal("0.08"))])
    assert quality.silver(df, "meter_readings").first()["capacity_utilization_pct"] == Decimal("1.25")


def test_metrics_count_each_rule_on_its_own(spark):
    df = frame(spark, "meter_readings", [reading(reading_id=None, demand_mw=Decimal("-1.000")), reading()])
    m = {r["rule"]: (r["failed_rows"], r["total_rows"]) for r in quality.expectation_metrics(df, "meter_readings").collect()}
    assert m["valid_reading_id"] == (1, 2)
    assert m["valid_demand"] == (1, 2)
    assert m["valid_voltage"] == (0, 2)
    assert len(m) == 7


def test_conservation_balances_with_repeats(spark):
    rows = [reading(), reading(), reading(demand_mw=None), reading(capacity_mw=Decimal("0.00"))]
    r = quality.conservation_counts(frame(spark, "meter_readings", rows), "meter_readings").first()
    assert (r["bronze_rows"], r["silver_rows"], r["quarantine_rows"], r["balanced"]) == (4, 2, 2, True)


def test_metrics_from_quarantine_equal_metrics_over_bronze(spark, odd_dir):
    from pyspark.sql import functions as F

    from gridlake.feeds import FEEDS

    for feed in FEEDS:
        bronze = spark.read.parquet(f"{odd_dir}/{feed}.parquet")
        direct = quality.expectation_metrics(bronze, feed)
        split = quality.split_metrics(quality.quarantine(bronze, feed), bronze.agg(F.count(F.lit(1)).alias("n")), feed)
        assert sorted(direct.collect()) == sorted(split.select(*direct.columns).collect())
