"""Saved reports through their change log: order, gaps, repeated requests and stops."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from gridlake import queries as q
from gridlake.operators import reports_sql
from gridlake.plans.report_log import TILE, ReportLog
from tests.duck import assert_same, connect

START = datetime(2026, 7, 1, 8, 30)


def tiles(spark, *rows):
    """Made-up requests: (item, report, owner, minutes after the start)."""
    return spark.createDataFrame([(i, r, o, "v", None, "t", 99, None if m is None else START + timedelta(minutes=m)) for i, r, o, m in rows], TILE)


def positions(log) -> dict[str, int]:
    return {r.item_id: r.position for r in log.tiles().collect()}


def test_positions_follow_requests_and_gaps_stay(spark, scratch):
    log = ReportLog(spark, scratch)
    log.add_tiles(tiles(spark, ("b", "r1", "ann", 5), ("a", "r1", "ann", 5), ("c", "r1", "bo", 90), ("d", "r2", "ann", 0), ("d", "r2", "ann", 7), ("e", "r2", "ann", None)))
    assert positions(log) == {"a": 0, "b": 1, "c": 2, "e": 0, "d": 1}
    log.remove_tiles(tiles(spark, ("b", "r1", "ann", 0), ("c", "r1", "ann", 0), ("x", "r1", "ann", 0), ("d", "r2", "ann", 0), ("e", "r2", "ann", 0)))
    log.add_tiles(tiles(spark, ("f", "r1", "ann", -60), ("g", "r2", "ann", 1), ("b", "r1", "ann", 5)))
    assert positions(log) == {"a": 0, "c": 2, "f": 3, "g": 0}
    log.remove_tiles(tiles(spark, ("g", "r2", "ann", 0)))
    found = {(r.owner_email, r.report_id): (r.item_count, r.last_position) for r in log.summary().collect()}
    assert found == {("ann", "r1"): (2, 3), ("bo", "r1"): (1, 2), ("ann", "r2"): (0, None)}


def test_requests_sent_again_after_a_stop_add_no_rows(spark, scratch, monkeypatch):
    log, add = ReportLog(spark, scratch), tiles(spark, ("a", "r1", "ann", 0), ("b", "r1", "ann", 1))
    drop = tiles(spark, ("a", "r1", "ann", 0))
    log.add_tiles(add)
    log.remove_tiles(drop)  # the tables don't follow the log yet, as after a stop
    for _ in range(2):
        log.add_tiles(add)
        log.remove_tiles(drop)
        assert positions(log) == {"b": 1}
    assert sorted(r.change for r in log.log().collect()) == ["report created", "tile added", "tile added", "tile removed"]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_stored_requests_equal_the_statement_twice(spark, folder, request):
    root = request.getfixturevalue(folder)
    for _ in range(2):
        assert_same(q.saved_report_changes(spark, root), connect(root), reports_sql.SAVED_REPORT_CHANGES_SQL)
