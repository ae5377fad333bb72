"""A table clustered by two columns keeps its rows, and filters on either skip most blocks."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import functions as F

from gridlake import queries as q
from gridlake.plans import clustering


def _share_covering(blocks, low: str, high: str, values: list) -> float:
    """The mean share of the blocks whose limits hold a value."""
    holding = sum(r[low] is not None and r[low] <= v <= r[high] for v in values for r in blocks)
    return holding / len(blocks) / len(values)


def _check(blocks, total: int, columns: dict[str, list]) -> None:
    sizes = [r.row_count for r in blocks]
    assert sorted(r.block for r in blocks) == list(range(len(blocks))) and len(blocks) >= 64
    assert sum(sizes) == total and max(sizes) <= 3 * total / len(blocks)
    for name, values in columns.items():
        if len(values) >= sqrt(len(blocks)):
            assert _share_covering(blocks, f"min_{name}", f"max_{name}", values) <= 3 / sqrt(len(blocks))


def test_readings_are_skipped_by_asset_and_by_date(spark, small_dir, mid_dir, odd_dir):
    for folder in (small_dir, mid_dir, odd_dir):
        rows = q.silver_meter_readings(spark, folder)
        columns = {c: [r[0] for r in rows.select(c).where(F.col(c).isNotNull()).distinct().collect()] for c in ("asset_id", "reading_date")}
        _check(q.cluster_silver_readings(spark, folder).collect(), rows.count(), columns)


def test_busy_values_and_equal_rows_are_split(spark, scratch):
    # A third of the rows are equal; another third has one value of x on all days.
    rows = spark.range(6000).selectExpr(
        "case id % 3 when 0 then 500 when 1 then 20 else id % 997 end as x",
        "case id % 3 when 0 then 7 else id % 101 end as y",
    )
    clustering.write_clustered(rows, f"{scratch}/t", "x", "y")
    stored = spark.read.parquet(f"{scratch}/t")
    assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty()
    blocks = clustering.block_list(spark, f"{scratch}/t", "x", "y").collect()
    _check(blocks, 6000, {c: [r[0] for r in rows.select(c).distinct().collect()] for c in "xy"})


def test_as_many_blocks_as_rows_in_a_small_table(spark, scratch):
    for n in (64, 1, 0):
        clustering.write_clustered(spark.range(n).selectExpr("id % 9 as x", "cast(null as int) as y"), f"{scratch}/{n}", "x", "y")
        blocks = clustering.block_list(spark, f"{scratch}/{n}", "x", "y").collect()
        assert [r.row_count for r in blocks] == [1] * n
