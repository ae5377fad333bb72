"""Quarantine streams that stop inside a micro-batch and go on: no row or rule count is lost or doubled."""

from __future__ import annotations

import pytest

from gridlake.feeds import FEEDS
from gridlake.plans.journal import complete_versions
from gridlake.streaming import streams
from tests.rows import frame, reading


def test_a_stopped_stream_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    bronze, schema = f"{scratch}/bronze", FEEDS["meter_readings"].bronze_ddl()
    rows = lambda *demands: frame(spark, "meter_readings", [reading(demand_mw=d) for d in demands])

    def run():
        return streams.run(streams.quarantine_from_bronze(
            spark, bronze, "meter_readings", f"{scratch}/quarantine/seed", f"{scratch}/counts/readings", f"{scratch}/checkpoint", schema, "seed"))

    rows(None, None).coalesce(1).write.parquet(bronze)
    run()
    rows(None).coalesce(1).write.mode("append").parquet(bronze)
    written = []

    def stop_at_second(path: str, number: int) -> str:
        written.append(path)
        if len(written) == 2:
            raise OSError("stopped between the rejected rows and their counts")
        return f"{path}/v={number:09d}-first"

    with monkeypatch.context() as stopped:
        stopped.setattr(streams, "new_version", stop_at_second)
        with pytest.raises(Exception, match="stopped between"):
            run()
    for _ in range(2):
        run()
    counts = streams.read_rule_counts(spark, f"{scratch}/counts").where("failed_rows > 0").collect()
    assert sorted((r.micro_batch, r.failed_rows, r.total_rows) for r in counts) == [(0, 2, 2), (1, 1, 1)]
    assert streams.read_layer(spark, f"{scratch}/quarantine").count() == 3
    assert list(complete_versions(spark, f"{scratch}/quarantine/seed")) == [0, 1]
