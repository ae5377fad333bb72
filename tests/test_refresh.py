"""The layered refresh: incremental batches equal a full refresh over all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlake.feeds import FEEDS
from gridlake.operators import gold, quality
from gridlake.plans import batches, medallion
from gridlake.plans.journal import Journal
from gridlake.sources.tables import read_table
from gridlake.streaming import streams


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_batch_equals_full_refresh(spark, small_dir, scratch):
    assert not medallion.is_complete(spark, medallion.RefreshRoot(f"{scratch}/root"))
    paths = medallion.full_refresh(spark, small_dir, out_root=f"{scratch}/root")
    assert medallion.is_complete(spark, paths)
    counts = {r["table_name"]: r["row_count"] for r in medallion.table_counts(spark, paths).collect()}
    assert counts["bronze_meter_readings"] == read_table(spark, small_dir, "meter_readings").count()

    lines = medallion.stream_lines_table(spark, small_dir)
    medallion.ingest_landing_batch(spark, paths, lines)
    # Running the batch again through the same checkpoints adds nothing.
    medallion.ingest_landing_batch(spark, paths, medallion.stream_lines_table(spark, small_dir))
    medallion.refresh_silver_gold(spark, paths)

    combined = {}
    for feed in FEEDS:
        cols = [n for n, _ in FEEDS[feed].bronze_columns]
        parsed = medallion.land_parsed(spark, small_dir, feed, f"{scratch}/parsed_{feed}")
        combined[feed] = read_table(spark, small_dir, feed).select(*cols).unionByName(parsed.select(*cols))
        _same(medallion.read_bronze(spark, paths, feed), combined[feed])
        q = streams.read_layer(spark, paths.quarantine(feed)).select(*[c for c in quality.quarantine(combined[feed], feed).columns if c != "quarantined_at"])
        _same(q, quality.quarantine(combined[feed], feed).drop("quarantined_at"))

    readings = quality.silver(combined["meter_readings"], "meter_readings")
    outages = quality.silver(combined["outage_events"], "outage_events")
    _same(medallion.read_gold(spark, paths, "gold_executive_kpis"), gold.executive_kpis(readings, outages))
    checks = {r["check_name"]: r["check_value"] for r in medallion.new_batch_checks(spark, paths).collect()}
    negative = combined["meter_readings"].where(F.col("demand_mw") < 0).count()
    quarantined_negative = streams.read_layer(spark, paths.quarantine("meter_readings")).where(
        F.col("demand_mw") < 0).count()
    assert quarantined_negative == negative
    assert int(checks["quarantined_meter_rows"]) == quality.quarantine(combined["meter_readings"], "meter_readings").count()
    assert medallion.check_gold_metadata(spark, paths).count() == 46


def test_touched_days_refresh_equals_recompute(spark, small_dir, scratch):
    old = {f: read_table(spark, small_dir, f) for f in batches.SCORED}
    journal = Journal(spark, f"{scratch}/late")
    batches.load_tables(journal, old, F.lit(batches.STORED))
    batches.write_scorecard(journal)
    untouched = journal.parts(batches.SCORECARD)["2026-06-02"]
    rows = []
    for feed in batches.SCORED:
        new = medallion.land_parsed(spark, small_dir, feed, f"{scratch}/new_{feed}")
        rows.append(quality.silver(old[feed], feed).unionByName(quality.silver(new, feed)))
    for _ in range(2):  # a batch that is applied again counts once
        batches.apply_landed_batches(journal, read_table(spark, small_dir, "landing_lines"), batches.SCORED)
        _same(batches.read_scorecard(journal), gold.executive_kpis(*rows))
    assert journal.parts(batches.SCORECARD)["2026-06-02"] == untouched


def test_every_table_keeps_its_description(spark, scratch):
    paths = medallion.RefreshRoot(f"{scratch}/described")
    medallion.describe_layers(spark, paths)
    for name, text in medallion.GOLD_TEXTS.items():
        medallion.write_comments(spark, paths.table(name), {None: text} | gold.GOLD_COMMENTS[name])
    assert medallion.table_descriptions(spark, paths).count() == 16
    medallion.write_comments(spark, paths.silver("grid_assets"), {None: " "})
    with pytest.raises(RuntimeError, match="silver_grid_assets"):
        medallion.table_descriptions(spark, paths)


def test_clustered_ranges_stay_small_enough_to_sort(spark, monkeypatch):
    monkeypatch.setattr(medallion, "ROWS_PER_RANGE", 100)
    rows = medallion.clustered(spark.range(2000), ["id"], 2000)
    ranges = rows.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).collect()
    assert sum(r.n for r in ranges) == 2000 and max(r.n for r in ranges) <= 200
    assert all(r.high - r.low + 1 == r.n for r in ranges)
