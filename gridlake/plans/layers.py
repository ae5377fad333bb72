"""Lazy bronze -> silver -> gold DataFrames over a folder of stored grid tables.

Nothing here runs a job: every property is a DataFrame whose plan starts at the
Parquet scans, so a query that needs two columns of one gold table reads two
columns' worth of the bronze files it depends on, with its filters pushed down.
The refresh jobs in ``medallion`` write the same DataFrames out.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.feeds import FEEDS
from gridlake.operators import gold, quality
from gridlake.session import configure
from gridlake.sources.tables import read_table


class GridLayers:
    """The medallion layers of one set of bronze grid tables.

    ``bronze`` maps feed name to a DataFrame (defaults: the tables under ``root``).
    ``as_of`` is the date asset ages are taken at (default: the newest asset landing).
    ``gold_root`` names a refresh root whose written gold tables are read instead of
    being derived again from bronze -- the way dashboards run on large data, where a
    report then scans a table of days x regions rather than the readings.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, as_of=None,
                 bronze: dict[str, DataFrame] | None = None, gold_root: str | None = None):
        self.spark = configure(spark)
        self.root = root
        self.as_of = as_of
        self.gold_root = gold_root
        self._bronze = dict(bronze or {})

    def _stored_gold(self, name: str) -> DataFrame | None:
        """A gold table written by a refresh under ``gold_root``, in its declared column order."""
        if self.gold_root is None:
            return None
        comments = gold.GOLD_COMMENTS[name]
        df = self.spark.read.parquet(f"{self.gold_root.rstrip('/')}/{name}")
        return gold.with_comments(df.select(*comments.keys()), comments)

    def bronze(self, feed: str) -> DataFrame:
        if feed not in self._bronze:
            if self.root is None:
                raise ValueError(f"no input for feed {feed}")
            self._bronze[feed] = read_table(self.spark, self.root, feed)
        return self._bronze[feed]

    def silver(self, feed: str) -> DataFrame:
        return quality.silver(self.bronze(feed), FEEDS[feed], self.as_of)

    def quarantine(self, feed: str) -> DataFrame:
        return quality.quarantine(self.bronze(feed), FEEDS[feed])

    def metrics(self, feed: str) -> DataFrame:
        return quality.expectation_metrics(self.bronze(feed), FEEDS[feed])

    @cached_property
    def valid_assets(self) -> DataFrame:
        return quality.validated(self.bronze("grid_assets"), FEEDS["grid_assets"], self.as_of)

    @cached_property
    def executive_kpis(self) -> DataFrame:
        stored = self._stored_gold("gold_executive_kpis")
        return stored if stored is not None else gold.executive_kpis(self.silver("meter_readings"), self.silver("outage_events"))

    @cached_property
    def feeder_risk(self) -> DataFrame:
        stored = self._stored_gold("gold_feeder_risk")
        return stored if stored is not None else gold.feeder_risk(self.valid_assets, self.silver("meter_readings"), self.silver("outage_events"))

    @cached_property
    def outage_root_cause(self) -> DataFrame:
        stored = self._stored_gold("gold_outage_root_cause")
        return stored if stored is not None else gold.outage_root_cause(self.silver("outage_events"))

    @cached_property
    def load_weather(self) -> DataFrame:
        stored = self._stored_gold("gold_load_weather")
        return stored if stored is not None else gold.load_weather(self.silver("meter_readings"), self.silver("weather_hourly"))

    def gold_tables(self) -> dict[str, DataFrame]:
        return {
            "gold_executive_kpis": self.executive_kpis,
            "gold_feeder_risk": self.feeder_risk,
            "gold_outage_root_cause": self.outage_root_cause,
            "gold_load_weather": self.load_weather,
        }

    def last_landed_at(self, *feeds: str):
        """Newest landing time among the given feeds' rows, as a scalar Column.

        Over stored gold tables this is the time the scorecard was last written, read
        from the file listing, so no column of the readings is scanned for it.
        """
        if self.gold_root is not None:
            kpis = self.spark.read.parquet(f"{self.gold_root.rstrip('/')}/gold_executive_kpis")
            return kpis.select(F.max("_metadata.file_modification_time")).scalar()
        feeds = feeds or ("meter_readings", "outage_events")
        stamps = None
        for feed in feeds:
            part = self.bronze(feed).select("_source_modified_at")
            stamps = part if stamps is None else stamps.unionByName(part)
        return stamps.select(F.max("_source_modified_at")).scalar()
