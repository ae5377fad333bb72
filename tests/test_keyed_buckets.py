"""A keyed table in buckets: merges rewrite only the buckets they change."""

from __future__ import annotations

from datetime import timedelta

import pytest

from gridlake.operators import latest
from gridlake.plans import keyed
from gridlake.plans.journal import PART, Journal
from tests.duck import rows_of
from tests.rows import T0, frame, reading


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, scratch):
    journal = Journal(spark, scratch)
    first = frame(spark, "meter_readings", [reading(reading_id=f"R{n}") for n in range(200)] + [reading(reading_id=None)])
    merge = lambda rows, **more: keyed.merge_into_buckets(journal, "readings", "reading_id", rows, **more)
    assert merge(first, buckets=16) == 16
    before = journal.parts("readings")

    later = T0 + timedelta(hours=1)
    batch = frame(spark, "meter_readings", [
        reading(reading_id="R7", ingest_ts=later, asset_id="new"), reading(reading_id="R7", ingest_ts=T0, asset_id="old"),
        reading(reading_id="R8"), reading(reading_id="R9", ingest_ts=None), reading(reading_id=None),
    ])
    assert merge(batch) == 1
    after = journal.parts("readings")
    assert sum(before[p] != after[p] for p in before) == 1 and before.keys() == after.keys()

    # Sent again, in whole or in part, the rows change nothing.
    assert [merge(batch), merge(first), journal.version()] == [0, 0, 2]
    assert rows_of(journal.read("readings").drop(PART)) == rows_of(latest.merge_by_key(first.union(batch), "reading_id"))


def test_a_merge_that_stopped_before_its_end_changes_nothing(spark, scratch, monkeypatch):
    journal = Journal(spark, scratch)
    rows = frame(spark, "meter_readings", [reading(), reading(reading_id="R2")])
    keyed.merge_into_buckets(journal, "readings", "reading_id", rows.where("reading_id = 'R1'"))

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Journal, "commit", stopped)
        with pytest.raises(RuntimeError):
            keyed.merge_into_buckets(journal, "readings", "reading_id", rows)
    assert journal.read("readings").count() == 1
    assert keyed.merge_into_buckets(journal, "readings", "reading_id", rows) == 1
    assert rows_of(journal.read("readings").drop(PART)) == rows_of(rows)


def test_batches_without_keys(spark, scratch):
    nothing = frame(spark, "meter_readings", [reading(reading_id=None)])
    for _ in range(2):
        assert keyed.merge_readings(spark, scratch, nothing).count() == 0
    assert keyed.merge_readings(spark, scratch, frame(spark, "meter_readings", [reading()])).count() == 1
