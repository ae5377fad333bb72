"""Reports on stored runs: model results, table freshness and recorded rule counts."""

from __future__ import annotations

import pytest

from gridlake import queries as q
from gridlake.feeds import FEEDS
from gridlake.operators import causal, gold
from tests.rows import asset, frame, outage, reading


def test_latest_model_run_and_predictions(spark, small_dir):
    run = q.ml_insights_latest(spark, small_dir).collect()
    assert len(run) == 1
    did = causal.diff_in_diff(q.gold_executive_kpis(spark, small_dir)).first()
    assert abs(run[0].diff_in_diff_estimate_usd - did.estimate_usd) < 1e-6
    assert q.asset_risk_classifier(spark, small_dir).count() == q.gold_feeder_risk(spark, small_dir).count()
    assert q.ml_insights_latest(spark, small_dir).first().run_id == run[0].run_id


def test_all_gold_tables_have_a_freshness(spark, small_dir):
    found = {r.table_name: r.status for r in q.data_freshness(spark, small_dir).collect()}
    assert len(found) == 6 and set(found.values()) == {"Fresh"}
    assert {r.status for r in q.data_freshness(spark, small_dir, as_of="2100-01-01").collect()} == {"Stale"}


def test_freshness_runs_the_model_on_the_refreshed_gold_tables(spark, small_dir, scratch, monkeypatch):
    q.gold_metadata_check(spark, small_dir)  # the refresh is stored now
    expected = causal.diff_in_diff(q.gold_executive_kpis(spark, small_dir)).first().estimate_usd
    monkeypatch.setattr(q, "_insights_folder", lambda *_: scratch)
    for table in ("executive_kpis", "feeder_risk"):
        monkeypatch.setattr(gold, table, lambda *_: pytest.fail("derived from the readings again"))
    assert q.data_freshness(spark, small_dir).count() == 6
    assert abs(q.ml_insights_latest(spark, small_dir).first().diff_in_diff_estimate_usd - expected) < 1e-6


def test_rule_counts_cover_every_rule(spark, small_dir):
    rules = {(feed, rule) for feed, spec in FEEDS.items() for rule, _ in spec.expectations}
    history = q.dq_metrics_history(spark, small_dir).where("stage = 'silver_refresh'").collect()
    assert {(r.feed, r.rule) for r in history} == rules


def test_changed_tables_get_a_new_model_run(spark, tmp_path):
    for feed, row in (("grid_assets", asset()), ("meter_readings", reading()), ("outage_events", outage())):
        frame(spark, feed, [row]).write.parquet(f"{tmp_path}/{feed}.parquet")
    before = q._insights_folder(spark, str(tmp_path))
    assert q._insights_folder(spark, str(tmp_path)) == before
    frame(spark, "outage_events", [outage(outage_id="O2")]).write.mode("append").parquet(f"{tmp_path}/outage_events.parquet")
    assert q._insights_folder(spark, str(tmp_path)) != before
