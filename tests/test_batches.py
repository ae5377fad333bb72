"""Layers kept by batch: batches added, replaced and withdrawn, with stops at any point."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridlake import queries as q
from gridlake.feeds import FEEDS
from gridlake.operators import gold, quality
from gridlake.plans import batches
from gridlake.plans.journal import PART, Journal
from gridlake.sources import landing
from gridlake.sources.tables import read_table
from tests.rows import T0, asset, frame, outage, reading, weather

LAYERS = ("bronze", "silver", "quarantine")


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.drop(PART, "quarantined_at").collect())


def everything(journal) -> dict[str, Counter]:
    return {f"{layer}_{feed}": rows_of(journal.read(f"{layer}_{feed}")) for feed in FEEDS for layer in LAYERS}


def stored(spark):
    return {
        "meter_readings": frame(spark, "meter_readings", [reading(), reading(), reading(reading_id=None)]),
        "outage_events": frame(spark, "outage_events", [outage()]),
        "grid_assets": frame(spark, "grid_assets", [asset(), asset(asset_id=None)]),
        "weather_hourly": frame(spark, "weather_hourly", [weather()]),
    }


def landed(spark, batch: str, readings: list[dict], assets: int = 0):
    """Made-up landing lines of one batch: readings, then assets, an unknown feed and an empty line."""
    good = dict(reading_id="R", asset_id="A1", reading_ts="2026-08-31T05:00:00Z", service_region="West", asset_type="Feeder",
                capacity_mw=10, demand_mw=5, voltage_kv=13, frequency_hz=60, outage_flag=False)
    master = dict(asset_id="A9", asset_type="Feeder", service_region="West", capacity_mw=5, criticality="High", commissioned_year=2000)
    lines = [("meter_readings", json.dumps(good | r)) for r in readings] + [("grid_assets", json.dumps(master))] * assets
    lines += [("tariffs", "{}"), ("outage_events", " ")]
    rows = [(f"f-{batch}", i, feed, batch, T0 + timedelta(days=400), text) for i, (feed, text) in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no long, feed string, batch string, file_modified_at timestamp, value string")


def full_refresh(spark, lines) -> dict[str, Counter]:
    out = {}
    for feed, rows in stored(spark).items():
        bronze = rows.unionByName(landing.parse_lines(landing.feed_lines(lines, feed), feed).select(*rows.columns))
        out |= {f"bronze_{feed}": rows_of(bronze), f"silver_{feed}": rows_of(quality.silver(bronze, feed)), f"quarantine_{feed}": rows_of(quality.quarantine(bronze, feed))}
    return out


def test_batches_equal_a_full_refresh_in_any_order_and_after_a_stop(spark, scratch, monkeypatch):
    first = landed(spark, "b1", [{}, {}, {"demand_mw": -5}, {"reading_ts": "2026-08-30T01:00:00Z"}], assets=2)
    second = landed(spark, "b2", [{"demand_mw": "oops"}])
    expected = full_refresh(spark, first.union(second))
    for name, order in (("a", [first, second]), ("b", [second, first, second]), ("c", [first.union(second)])):
        journal = Journal(spark, f"{scratch}/{name}")
        batches.load_tables(journal, stored(spark), F.lit(batches.STORED))
        before = everything(journal)
        with monkeypatch.context() as stopped:
            stopped.setattr(Journal, "commit", lambda *_: pytest.fail("stopped", pytrace=False))
            with pytest.raises(pytest.fail.Exception):
                batches.apply_landed_batches(journal, first)
        assert everything(journal) == before
        for lines in order:
            report = batches.apply_landed_batches(journal, lines)
        assert everything(journal) == expected
    assert {tuple(r) for r in report.collect()} == {
        ("meter_readings", "b1", 4, 3, 1, 2, 5), ("meter_readings", "b2", 1, 0, 1, 0, 5), ("grid_assets", "b1", 2, 2, 0, None, 3)}


def test_a_batch_that_comes_again_without_valid_rows_loses_its_old_ones(spark, scratch):
    journal = Journal(spark, scratch)
    batches.load_tables(journal, stored(spark), F.lit(batches.STORED))
    batches.apply_landed_batches(journal, landed(spark, "b1", [{}]))
    kept = journal.parts("silver_meter_readings")[batches.STORED]
    batches.apply_landed_batches(journal, landed(spark, "b1", [{"demand_mw": -1}]))
    assert everything(journal) == full_refresh(spark, landed(spark, "b1", [{"demand_mw": -1}]))
    assert journal.parts("silver_meter_readings") == {batches.STORED: kept}


def test_withdrawn_batch_leaves_all_layers(spark, scratch, monkeypatch):
    late = T0 - timedelta(days=3)
    readings = [reading(), reading(batch_id="bad"), reading(batch_id="bad", reading_ts=late), reading(batch_id=None, reading_ts=late, service_region="East"),
                reading(batch_id="bad", demand_mw=None), reading(batch_id="", reading_ts=datetime(2026, 7, 1))]
    outages = [outage(), outage(batch_id="bad", outage_start=late), outage(outage_start=late)]
    tables = {"meter_readings": frame(spark, "meter_readings", readings), "outage_events": frame(spark, "outage_events", outages)}
    journal = Journal(spark, scratch)
    batches.load_tables(journal, tables, F.col("batch_id"))
    batches.write_scorecard(journal)
    before = rows_of(batches.read_scorecard(journal))
    with monkeypatch.context() as stopped:
        stopped.setattr(Journal, "commit", lambda *_: pytest.fail("stopped", pytrace=False))
        with pytest.raises(pytest.fail.Exception):
            batches.withdraw_batch(journal, "bad")
    assert rows_of(batches.read_scorecard(journal)) == before
    batches.withdraw_batch(journal, "bad")
    version = journal.version()
    for batch in ("bad", "never landed"):
        batches.withdraw_batch(journal, batch)
    assert journal.version() == version
    rest = {feed: rows.where("batch_id is null or batch_id != 'bad'") for feed, rows in tables.items()}
    expected = gold.executive_kpis(*(quality.silver(rest[f], f) for f in ("meter_readings", "outage_events")))
    assert rows_of(batches.read_scorecard(journal)) == rows_of(expected) != before
    assert all("bad" not in journal.parts(f"{layer}_{feed}") for feed in rest for layer in LAYERS)
    assert rows_of(journal.read("bronze_meter_readings")) == rows_of(rest["meter_readings"])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_scorecard_of_stored_tables_without_a_batch(spark, folder, request):
    root = request.getfixturevalue(folder)
    rest = [quality.silver(read_table(spark, root, f).where("batch_id is null or batch_id != '20260720-01'"), f) for f in ("meter_readings", "outage_events")]
    assert rows_of(q.withdraw_batch(spark, root)) == rows_of(gold.executive_kpis(*rest))
