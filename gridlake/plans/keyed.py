"""Keyed tables maintained by merging landed batches: the asset master and readings by id.

Parquet has no in-place MERGE, so a merge writes new files and then makes them current.

* Readings: the table is cut into buckets by a hash of the reading id, each with a version
  of its own in a journal. A batch rewrites only the buckets in which it changes a row, all
  at once, so merging it again changes nothing.
* Asset master: the number of versions of an asset counts distinct landed rows, so
  the store keeps the distinct landed rows (``history``) next to the current table;
  a batch adds only rows not seen before (an anti-join on all columns), and the
  current table is derived from the history. Both are folders of snapshots
  ``<table>/v=<n>``; readers take the newest complete one.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import latest
from gridlake.plans.journal import PART, Journal

#: Rows of a keyed table that are rewritten together, about 256 MB.
ROWS_PER_BUCKET, LEAST_BUCKETS = 4_000_000, 8


def _snapshots(spark: SparkSession, table_path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest complete snapshot of a keyed table, or None before the first merge."""
    versions = _snapshots(spark, table_path)
    if not versions:
        return None
    return spark.read.parquet(f"{table_path}/v={versions[-1]:06d}")


def _write_next(spark: SparkSession, table_path: str, df: DataFrame) -> DataFrame:
    versions = _snapshots(spark, table_path)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{table_path}/v={nxt:06d}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _bucket(key: str, buckets: int) -> Column:
    """The part of a keyed table that a key lies in; its name tells how many there are."""
    return F.concat(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"), F.lit(f" of {buckets}"))


def merge_into_buckets(journal: Journal, table: str, key: str, batch: DataFrame, buckets: int | None = None) -> int:
    """Merge ``batch`` into ``table``, one newest copy for each ``key``; how many buckets were rewritten.

    The first merge fixes the number of buckets: as given, or one for each
    ``ROWS_PER_BUCKET`` rows of its batch. Rows with a null key are not merged, nor are those
    older than the stored copy or equal to it.
    """
    known = next(iter(journal.parts(table)), None)
    if known is not None:
        buckets = int(known.rsplit(" ", 1)[1])
    elif buckets is None:
        buckets = max(LEAST_BUCKETS, ceil(batch.count() / ROWS_PER_BUCKET))
    bucket = _bucket(key, buckets)
    if known is not None:
        newest = latest.merge_by_key(batch, key)
        version = latest.version_order(newest, [c for c in newest.columns if c != key])
        touched = [r[0] for r in newest.select(bucket).distinct().collect()]
        stored = journal.read(table, touched).select(key, version.alias("__stored"))
        newer = newest.join(stored, key, "left").where(F.col("__stored").isNull() | (version > F.col("__stored")))
        changed = [r[0] for r in newer.select(bucket).distinct().collect()]
        if not changed:
            return 0
        batch = batch.where(bucket.isin(changed))
        merged = latest.merge_by_key(batch, key, journal.read(table, changed).drop(PART))
    else:
        merged = latest.merge_by_key(batch, key)
    staged = journal.stage(merged, bucket)
    journal.commit({table: staged})
    return len(staged.parts)


def merge_readings(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of landed readings into the table keyed by reading id; returns the table."""
    journal = Journal(spark, table_path)
    merge_into_buckets(journal, "readings", "reading_id", batch)
    return journal.read("readings").drop(PART)


def merge_assets(spark: SparkSession, store_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of landed asset rows; returns the current asset master."""
    history_path = f"{store_path}/history"
    history = read_current(spark, history_path)
    rows = batch.where(F.col("asset_id").isNotNull() & F.col("_rescued_data").isNull()).dropDuplicates()
    if history is not None:
        # Null-safe equality on every column: a row equal to a seen one is not new.
        cond = None
        for c in rows.columns:
            eq = rows[c].eqNullSafe(history[c])
            cond = eq if cond is None else cond & eq
        new_rows = rows.join(history, cond, "left_anti")
        rows = history.unionByName(new_rows)
    history = _write_next(spark, history_path, rows)
    return _write_next(spark, f"{store_path}/current", latest.asset_master_current(history))


# Tables of the dashboard's own state: saved reports, their tiles, owner settings and
# the question log, created empty when a deployment starts.
APP_STATE_TABLES = {
    "reports": "report_id STRING, owner_email STRING, name STRING, description STRING, "
               "created_at TIMESTAMP, updated_at TIMESTAMP",
    "report_items": "item_id STRING, report_id STRING, owner_email STRING, visual_id STRING, "
                    "filters_json STRING, title STRING, position INT, created_at TIMESTAMP",
    "user_settings_log": "owner_email STRING, tone STRING, landing_page STRING, default_filters_json STRING, "
                         "updated_at TIMESTAMP, change_id STRING, op STRING",
    "ai_questions": "id STRING, user_email STRING, question STRING, conversation_id STRING, "
                    "latency_ms BIGINT, status STRING, feedback STRING, created_at TIMESTAMP",
}


def ensure_app_state(spark: SparkSession, root: str) -> list[str]:
    """Create each app-state table that does not exist yet (empty, with its schema).

    Writing in ``ignore`` mode leaves an existing table untouched, so this is safe to
    run on every start. Returns the table paths.
    """
    paths = []
    for name, ddl in APP_STATE_TABLES.items():
        path = f"{root.rstrip('/')}/{name}"
        spark.createDataFrame([], ddl).write.mode("ignore").parquet(path)
        paths.append(path)
    return paths
