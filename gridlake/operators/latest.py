"""Newest version per key: the upsert rule behind the asset master and the readings merge.

The newest version is the one with the latest ``ingest_ts`` (missing counts as
oldest), then the latest ``_source_modified_at``, then the greatest ``_source_file``;
the remaining columns break any leftover tie so the choice never depends on row
order. It is computed as ``max`` over a struct whose leading fields are that order,
which Spark aggregates partially on each partition before the shuffle: a key with
millions of copies still moves one row per partition. Because ``max`` is associative
and idempotent, merging batches one by one (in any grouping) gives the same table as
one merge, and re-applying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ["ingest_ts", "_source_modified_at", "_source_file"]


def version_order(df: DataFrame, attrs: list[str]):
    """Struct whose ordering is the version order, ending in every other attribute."""
    fields = [F.col("ingest_ts").isNotNull().alias("__has_ingest")]
    fields += [F.col(c).alias(c) for c in ORDER_COLUMNS]
    fields += [F.col(c).alias(c) for c in attrs if c not in ORDER_COLUMNS]
    return F.struct(*fields)


def latest_version(df: DataFrame, key: str, attrs: list[str], extra_aggs=()) -> DataFrame:
    """One row per ``key`` holding the columns ``attrs`` of its newest version."""
    grouped = df.groupBy(key).agg(F.max(version_order(df, attrs)).alias("__v"), *extra_aggs)
    extra = [c for c in grouped.columns if c not in (key, "__v")]
    return grouped.select(F.col(key), *[F.col(f"__v.{c}").alias(c) for c in attrs], *extra)


ASSET_ATTRIBUTES = [
    "asset_type", "service_region", "capacity_mw", "criticality", "commissioned_year", "batch_id",
]


def asset_master_current(assets: DataFrame) -> DataFrame:
    """Current asset master: one row per asset id, the newest landed version wins.

    Only parsed rows with an asset id take part. Exact repeats of a landed row are
    one version: rows are de-duplicated first (a shuffle on the whole row, which
    spreads a hot asset over many tasks), then folded per asset with partial
    aggregation.
    """
    rows = assets.where(F.col("asset_id").isNotNull() & F.col("_rescued_data").isNull())
    distinct_rows = rows.dropDuplicates()
    attrs = ASSET_ATTRIBUTES + ["ingest_ts"]
    current = latest_version(
        distinct_rows, "asset_id", attrs, [F.count(F.lit(1)).alias("versions")]
    )
    return current.select(
        "asset_id", "asset_type", "service_region", "capacity_mw", "criticality",
        "commissioned_year", "batch_id", F.col("ingest_ts").alias("valid_from"),
        F.col("versions").cast("bigint"),
    )


def merge_by_key(rows: DataFrame, key: str, current: DataFrame | None = None) -> DataFrame:
    """Keyed table after merging ``rows`` into ``current``: one newest copy per key.

    Rows with a null key are not merged. ``current`` has the same columns as
    ``rows``; merging batches in landing order gives the same table as one merge.
    """
    incoming = rows.where(F.col(key).isNotNull())
    if current is not None:
        incoming = current.unionByName(incoming)
    attrs = [c for c in incoming.columns if c != key]
    return latest_version(incoming, key, attrs).select(*rows.columns)


def compact_changes(log: DataFrame, key: str, order: list[str], op_col: str = "op",
                    delete_value: str = "delete") -> DataFrame:
    """Current state of a change log: the newest change per key, unless it is a delete.

    Each change row carries the full record; ``order`` columns (newest last) pick the
    newest change, and a newest change whose ``op_col`` is ``delete_value`` removes the
    key. Like ``latest_version`` this is a ``max`` over a struct, aggregated partially
    before the shuffle, so a key with many saves costs one row per partition.
    """
    attrs = [c for c in log.columns if c != key]
    version = F.struct(*[F.col(c).alias(c) for c in order], *[F.col(c).alias(c) for c in attrs if c not in order])
    newest = log.groupBy(key).agg(F.max(version).alias("__v"))
    current = newest.where(F.col(f"__v.{op_col}").isNull() | (F.col(f"__v.{op_col}") != delete_value))
    return current.select(key, *[F.col(f"__v.{c}").alias(c) for c in attrs if c != op_col])


def compact_partial_changes(log: DataFrame, key: str, order: list[str], op_col: str = "op",
                            delete_value: str = "delete") -> DataFrame:
    """Current state of a change log whose changes may set only some columns.

    Each column takes its newest non-null value among the changes after the key's
    newest delete; a key whose newest change is a delete has no current row. The
    newest delete per key is one aggregate (one row per key) joined back on the key,
    which adaptive execution splits when one key holds a large share of the changes;
    the per-column values are ``max`` over (order, value) structs, aggregated
    partially before the shuffle.
    """
    attrs = [c for c in log.columns if c not in (key, op_col) and c not in order]
    stamp = F.struct(*[F.col(c) for c in order])
    is_delete = F.col(op_col) == F.lit(delete_value)
    deletes = log.groupBy(key).agg(
        F.max(F.when(is_delete, stamp)).alias("__last_delete"),
        F.max(stamp).alias("__last_change"),
    )
    alive = deletes.where(
        F.col("__last_delete").isNull() | (F.col("__last_change") > F.col("__last_delete"))
    )
    live = log.join(alive, key).where(
        ~is_delete & (F.col("__last_delete").isNull() | (stamp > F.col("__last_delete")))
    )
    values = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(stamp.alias("o"), F.col(c).alias("v")))).alias(c)
        for c in attrs
    ]
    folded = live.groupBy(key).agg(F.max(stamp).alias("__stamp"), *values)
    return folded.select(
        key,
        *[F.col(f"__stamp.{c}").alias(c) for c in order],
        *[F.col(f"{c}.v").alias(c) for c in attrs],
    )
