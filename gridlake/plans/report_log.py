"""Saved dashboard reports and their tiles, kept up to date through a log of changes.

Every report created, tile added and tile removed is one row of an append-only log. A request
that the log already has is skipped, so requests may be sent again after a stop. The current
tables of reports and tiles follow from the log: each is stored with the number of the log
version it includes, and later versions are applied to it before anything else happens.

One job at a time may write to a log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.plans.journal import complete_versions, new_version

CREATE, ADD, REMOVE = "report created", "tile added", "tile removed"
TILE = "item_id STRING, report_id STRING, owner_email STRING, visual_id STRING, filters_json STRING, title STRING, position INT, created_at TIMESTAMP"
REPORT = "report_id STRING, owner_email STRING, created_at TIMESTAMP"
LOG = f"change STRING, {TILE}"


class ReportLog:
    """The log of changes below ``root`` and the tables that follow from it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self, after: int = 0) -> DataFrame:
        """The changes of all log versions after a given one."""
        folders = [f for v, f in complete_versions(self.spark, f"{self.root}/log").items() if v > after]
        return self.spark.read.schema(LOG).parquet(*folders) if folders else self.spark.createDataFrame([], LOG)

    def reports(self) -> DataFrame:
        """Every report created: report_id, owner_email, created_at."""
        return self._current("reports", REPORT, lambda old, new: old.union(new.where(F.col("change") == CREATE).select(*old.columns)))

    def tiles(self) -> DataFrame:
        """The tiles that reports hold now."""
        def follow(old: DataFrame, new: DataFrame) -> DataFrame:
            removed = new.where(F.col("change") == REMOVE).select("item_id")
            return old.union(new.where(F.col("change") == ADD).select(*old.columns)).join(removed, "item_id", "left_anti").select(*old.columns)

        return self._current("tiles", TILE, follow)

    def _current(self, table: str, shape: str, follow) -> DataFrame:
        newest = max(complete_versions(self.spark, f"{self.root}/log"), default=0)
        stored = complete_versions(self.spark, f"{self.root}/{table}")
        included = max(stored, default=0)
        rows = self.spark.read.schema(shape).parquet(stored[included]) if stored else self.spark.createDataFrame([], shape)
        if included == newest:
            return rows
        # A tile is added and removed in different versions, so they are applied one by one.
        for version, folder in complete_versions(self.spark, f"{self.root}/log").items():
            if version > included:
                rows = follow(rows, self.spark.read.schema(LOG).parquet(folder))
        target = new_version(f"{self.root}/{table}", newest)
        rows.write.parquet(target)
        return self.spark.read.schema(shape).parquet(target)

    def _append(self, changes: DataFrame) -> None:
        if not changes.isEmpty():
            newest = max(complete_versions(self.spark, f"{self.root}/log"), default=0)
            changes.select(*[c.split()[0] for c in LOG.split(", ")]).write.parquet(new_version(f"{self.root}/log", newest + 1))

    def add_tiles(self, requests: DataFrame) -> None:
        """Add tiles in the order of created_at, then item_id; create the reports that don't exist yet.

        ``requests`` has the columns of a tile, ``item_id`` naming the request; its ``position``, if any,
        is ignored. A tile takes position 0 in a report without tiles, else the one after the
        greatest. Reports belong to one owner each, positions to a ``report_id``. Of requests
        with one ``item_id`` the first counts; those added before, removed since or not, are skipped.
        """
        columns = [c.split()[0] for c in TILE.split(", ") if not c.startswith("position")]
        order = F.struct("created_at", "item_id", *[c for c in columns if c not in ("created_at", "item_id")])
        new = requests.select(*columns).groupBy(F.col("item_id").alias("request")).agg(F.min(order).alias("tile")).select("tile.*")
        new = new.join(self.log().where(F.col("change") == ADD).select("item_id"), "item_id", "left_anti")

        # A report may get a large share of all tiles: they are numbered within each hour, after those of earlier hours.
        hour = F.coalesce(F.date_trunc("hour", "created_at"), F.timestamp_seconds(F.lit(0))).alias("hour")
        new = new.select("*", hour)
        before = Window.partitionBy("report_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        hours = new.groupBy("report_id", "hour").agg(F.count("*").alias("n")).select("report_id", "hour", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
        used = self.tiles().groupBy("report_id").agg((F.max("position") + 1).alias("used"))
        place = F.row_number().over(Window.partitionBy("report_id", "hour").orderBy("created_at", "item_id")) - 1
        placed = new.withColumn("place", place).join(hours, ["report_id", "hour"]).join(used, "report_id", "left")
        added = placed.withColumn("position", (F.coalesce("used", F.lit(0)) + F.col("earlier") + F.col("place")).cast("int"))

        created = new.groupBy("report_id", "owner_email").agg(F.min("created_at").alias("created_at"))
        created = created.join(self.reports(), ["report_id", "owner_email"], "left_anti")
        self._append(added.withColumn("change", F.lit(ADD)).unionByName(created.withColumn("change", F.lit(CREATE)), allowMissingColumns=True))

    def remove_tiles(self, requests: DataFrame) -> None:
        """Remove the tiles named by ``owner_email``, ``report_id`` and ``item_id``; gaps in positions stay.

        Requests for tiles that aren't there, or belong to another owner or report, are skipped.
        """
        removed = self.tiles().join(requests.select("item_id", "report_id", "owner_email").distinct(), ["item_id", "report_id", "owner_email"], "left_semi")
        self._append(removed.withColumn("change", F.lit(REMOVE)))

    def summary(self) -> DataFrame:
        """Every report with its number of tiles and the greatest position in use: ..., item_count, last_position."""
        tiles = self.tiles().groupBy("owner_email", "report_id").agg(F.count("*").alias("item_count"), F.max("position").alias("last_position"))
        found = self.reports().join(tiles, ["owner_email", "report_id"], "left")
        return found.select("owner_email", "report_id", "created_at", F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"), "last_position")
