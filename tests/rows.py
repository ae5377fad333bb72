"""Builders for small bronze rows (made up for the tests)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from gridlake.feeds import FEEDS

T0 = datetime(2026, 7, 15, 12, 0)


def reading(**over):
    row = dict(
        reading_id="R1", asset_id="A1", reading_ts=T0, service_region="West", asset_type="Feeder",
        capacity_mw=Decimal("10.00"), demand_mw=Decimal("5.000"), voltage_kv=Decimal("13.000"),
        frequency_hz=Decimal("60.000"), outage_flag=False, ingest_ts=T0, source_system="test",
        batch_id="20260716-01", _rescued_data=None, _source_file="f1", _source_modified_at=T0,
    )
    row.update(over)
    return row


def outage(**over):
    row = dict(
        outage_id="O1", asset_id="A1", outage_start=T0, service_region="West", asset_type="Feeder",
        criticality="High", duration_minutes=30, customers_affected=100, cause="Storm",
        restoration_cost_usd=Decimal("1000.00"), lost_revenue_usd=Decimal("500.00"), severity="Major",
        ingest_ts=T0, source_system="test", batch_id="20260716-01", _rescued_data=None,
        _source_file="f1", _source_modified_at=T0,
    )
    row.update(over)
    return row


def asset(**over):
    row = dict(
        asset_id="A1", asset_type="Feeder", service_region="West", capacity_mw=Decimal("10.00"),
        criticality="High", commissioned_year=2000, ingest_ts=T0, source_system="test",
        batch_id="20260716-01", _rescued_data=None, _source_file="f1", _source_modified_at=T0,
    )
    row.update(over)
    return row


def weather(**over):
    row = dict(
        weather_ts=T0, service_region="West", temperature_f=Decimal("90.0"), wind_mph=Decimal("5.0"),
        condition="Clear", alert_level="Normal", ingest_ts=T0, source_system="test",
        batch_id="20260716-01", _rescued_data=None, _source_file="f1", _source_modified_at=T0,
    )
    row.update(over)
    return row


def frame(spark, feed: str, rows: list[dict]):
    spec = FEEDS[feed]
    names = [n for n, _ in spec.bronze_columns]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], spec.bronze_ddl())
