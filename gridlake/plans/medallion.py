"""The layered refresh: landed data -> bronze -> silver and quarantine -> gold.

Layout of one refresh root (a folder in the cluster's shared storage)::

    bronze_<feed>/<source>/        append-only sinks (source: seed tables, landed lines)
    quarantine_<feed>/<source>/    append-only sinks fed by the bronze sinks
    silver_<feed>/                 replaced on each refresh, partitioned by date
    gold_<table>/                  replaced on each refresh (scorecard partitioned by date)
    dq_metrics/                    rule counts of each silver refresh
    dq_stream_metrics/<stream>/    rule counts of each micro-batch of a quarantine stream
    _checkpoints/<stream>/         one checkpoint per stream

``full_refresh`` starts a new root, so earlier outputs and checkpoints are never
reused; ``ingest_landing_batch`` appends new landed lines through the existing
checkpoints and ``refresh_silver_gold`` recomputes the derived tables. After every
refresh the gold column descriptions and the bronze/silver/quarantine balance are
checked, and the run fails when either check fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.feeds import FEEDS
from gridlake.operators import gold, quality
from gridlake.session import configure, new_run_folder
from gridlake.sources import landing
from gridlake.sources.tables import read_table
from gridlake.streaming import streams

GOLD_TABLES = ["gold_executive_kpis", "gold_feeder_risk", "gold_outage_root_cause", "gold_load_weather"]
EXPECTED_GOLD_COLUMNS = 46
SILVER_PARTITION = {
    "meter_readings": "reading_date",
    "outage_events": "outage_date",
    "weather_hourly": "weather_date",
    "grid_assets": None,
}
GOLD_PARTITION = {"gold_executive_kpis": "metric_date"}
#: What each table of the layers holds; the text is stored with the table.
FEED_NAMES = {
    "meter_readings": "Meter readings", "outage_events": "Outage events",
    "grid_assets": "Versions of the grid assets", "weather_hourly": "Hourly weather observations",
}
LAYER_TEXTS = {
    "bronze": "{} as they landed, unparsed fields and source files included",
    "silver": "{} that pass every quality rule, with derived columns",
    "quarantine": "{} that break a quality rule, with the first rule broken",
}
GOLD_TEXTS = {
    "gold_executive_kpis": "Daily scorecard of each service region: load, outages, cost and reliability",
    "gold_feeder_risk": "Grid assets ranked by an explainable risk score, with the recommended action",
    "gold_outage_root_cause": "Outages by day, region, cause and severity, with their impact",
    "gold_load_weather": "Daily load of each service region beside its weather",
}
#: Rows of a key range that one task sorts and writes: some 75 MB of silver readings in memory.
ROWS_PER_RANGE = 250_000
SEED_SOURCE = "seed"
LANDING_SOURCE = "landing"


@dataclass
class RefreshRoot:
    """Paths of one refresh root."""

    root: str

    def bronze(self, feed: str) -> str:
        return f"{self.root}/bronze_{feed}"

    def quarantine(self, feed: str) -> str:
        return f"{self.root}/quarantine_{feed}"

    def silver(self, feed: str) -> str:
        return f"{self.root}/silver_{feed}"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _bronze_schema(feed: str, with_lines: bool):
    spec = FEEDS[feed]
    ddl = spec.bronze_ddl() + ", `_ingested_at` TIMESTAMP"
    if with_lines:
        ddl = (
            ", ".join(f"`{n}` {t}" for n, t in spec.declared_columns)
            + ", `_rescued_data` STRING, `_source_file` STRING, `_line_no` BIGINT,"
            " `_source_modified_at` TIMESTAMP, `_ingested_at` TIMESTAMP, `batch` STRING"
        )
    return ddl


def read_bronze(spark: SparkSession, paths: RefreshRoot, feed: str) -> DataFrame:
    """Every bronze row of a feed, from all sources, in the bronze column order."""
    cols = [n for n, _ in FEEDS[feed].bronze_columns]
    return streams.read_layer(spark, paths.bronze(feed)).select(*cols)


def read_silver(spark: SparkSession, paths: RefreshRoot, feed: str) -> DataFrame:
    return spark.read.parquet(paths.silver(feed)).select(*FEEDS[feed].silver_columns)


def _start_quarantine(spark: SparkSession, paths: RefreshRoot, feed: str, source: str, with_lines: bool):
    return streams.quarantine_from_bronze(
        spark,
        f"{paths.bronze(feed)}/{source}",
        feed,
        f"{paths.quarantine(feed)}/{source}",
        f"{paths.table('dq_stream_metrics')}/{feed}_{source}",
        paths.checkpoint(f"quarantine_{feed}_{source}"),
        _bronze_schema(feed, with_lines),
        source,
    )


def _write_silver(spark: SparkSession, paths: RefreshRoot, as_of) -> dict[str, DataFrame]:
    """Replace the silver tables from all of bronze, record rule metrics; return silver read back.

    A silver row passes every rule, so each rule's failures all lie in the quarantine
    table: the metrics are one aggregate over the quarantined rows (a small share of
    bronze) plus the bronze row count, which Parquet answers from file footers. No
    second pass over bronze is needed for them.
    """
    frames = []
    for feed in FEEDS:
        spec = FEEDS[feed]
        bronze = read_bronze(spark, paths, feed)
        silver = quality.silver(bronze, feed, as_of)
        part = SILVER_PARTITION[feed]
        writer = clustered(silver, spec.cluster_by, bronze.count()).write.mode("overwrite")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(paths.silver(feed))
        quarantined = streams.read_layer(spark, paths.quarantine(feed))
        frames.append(quality.split_metrics(quarantined, bronze.agg(F.count(F.lit(1)).alias("n")), spec))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out.select(
        F.lit("silver_refresh").alias("stage"), F.lit(None).cast("bigint").alias("micro_batch"),
        "feed", "rule", "failed_rows", "total_rows", F.current_timestamp().alias("recorded_at"),
    ).write.mode("append").parquet(paths.table("dq_metrics"))
    return {feed: read_silver(spark, paths, feed) for feed in FEEDS}


def read_rule_counts(spark: SparkSession, paths: RefreshRoot) -> DataFrame:
    """Broken rules counted at each silver refresh and in each micro-batch of the quarantine streams."""
    refreshed = spark.read.schema(streams.RULE_COUNTS).parquet(paths.table("dq_metrics"))
    return refreshed.unionByName(streams.read_rule_counts(spark, paths.table("dq_stream_metrics")))


def clustered(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Rows range-partitioned and sorted by the table's clustering keys before a write.

    Each task then holds a contiguous key range -- one or two days, a slice of a busy
    day when it is large -- and writes few, well-sized files per date folder, sorted
    so that Parquet min/max statistics prune scans on the keys. The trailing key
    (asset or timestamp) lets a day that holds a third of the rows split over many
    tasks. The number of ranges follows from ``rows``, the most rows that ``df`` can
    have: ranges sized by their compressed bytes can be too large to sort in memory.
    """
    if not keys:
        return df
    return df.repartitionByRange(max(1, -(-rows // ROWS_PER_RANGE)), *keys).sortWithinPartitions(*keys)


def _valid_assets(spark: SparkSession, paths: RefreshRoot, as_of) -> DataFrame:
    return quality.validated(read_bronze(spark, paths, "grid_assets"), "grid_assets", as_of)


def _write_gold(spark: SparkSession, paths: RefreshRoot, silver: dict[str, DataFrame], as_of) -> None:
    readings, outages, weather = silver["meter_readings"], silver["outage_events"], silver["weather_hourly"]
    tables = {
        "gold_executive_kpis": gold.executive_kpis(readings, outages),
        "gold_feeder_risk": gold.feeder_risk(_valid_assets(spark, paths, as_of), readings, outages),
        "gold_outage_root_cause": gold.outage_root_cause(outages),
        "gold_load_weather": gold.load_weather(readings, weather),
    }
    for name, df in tables.items():
        part = GOLD_PARTITION.get(name)
        writer = df.write.mode("overwrite")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(paths.table(name))
        write_comments(spark, paths.table(name), {None: GOLD_TEXTS[name]} | gold.GOLD_COMMENTS[name])


def write_comments(spark: SparkSession, table_path: str, comments: dict[str | None, str]) -> None:
    """Store descriptions beside a table (``_comments``), readers skip the folder.

    The key is a column's name, or None for the description of the table itself.

    Parquet keeps descriptions of data columns in its schema, but a partition column
    lives in folder names; the side table holds every column's description.
    """
    rows = [(name, text) for name, text in comments.items()]
    spark.createDataFrame(rows, "column_name STRING, comment STRING").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{table_path}/_comments")


def read_comments(spark: SparkSession, table_path: str) -> dict[str | None, str]:
    try:
        rows = spark.read.schema("column_name STRING, comment STRING").json(f"{table_path}/_comments").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r.column_name: r.comment for r in rows}


def read_gold(spark: SparkSession, paths: RefreshRoot, name: str) -> DataFrame:
    """A gold table in its declared column order (partition columns move last on disk)."""
    df = spark.read.parquet(paths.table(name))
    comments = gold.GOLD_COMMENTS[name]
    return gold.with_comments(df.select(*comments.keys()), comments)


def gold_column_report(spark: SparkSession, paths: RefreshRoot) -> DataFrame:
    """One row per gold column with its stored description and whether it is usable."""
    rows = []
    for name in GOLD_TABLES:
        side = read_comments(spark, paths.table(name))
        for f in spark.read.parquet(paths.table(name)).schema.fields:
            comment = (f.metadata or {}).get("comment") or side.get(f.name)
            rows.append((name, f.name, comment, bool(comment and comment.strip())))
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, comment STRING, documented BOOLEAN")


def check_gold_metadata(spark: SparkSession, paths: RefreshRoot) -> DataFrame:
    """Fail unless all gold columns (46) carry a non-blank description; return the report."""
    report = gold_column_report(spark, paths)
    rows = report.collect()
    missing = [f"{r.table_name}.{r.column_name}" for r in rows if not r.documented]
    if len(rows) != EXPECTED_GOLD_COLUMNS or missing:
        raise RuntimeError(
            f"gold metadata check failed: {len(rows)} columns (expected {EXPECTED_GOLD_COLUMNS}), "
            f"undocumented: {missing}"
        )
    return report


def describe_layers(spark: SparkSession, paths: RefreshRoot) -> None:
    """Store the description of every bronze, silver and quarantine table with it."""
    for layer, text in LAYER_TEXTS.items():
        for feed, rows in FEED_NAMES.items():
            write_comments(spark, paths.table(f"{layer}_{feed}"), {None: text.format(rows)})


def table_descriptions(spark: SparkSession, paths: RefreshRoot) -> DataFrame:
    """Every table of the layers with its stored description; fails if one has none."""
    names = [f"{layer}_{feed}" for layer in LAYER_TEXTS for feed in FEED_NAMES] + GOLD_TABLES
    rows = [(name, name.split("_")[0], read_comments(spark, paths.table(name)).get(None)) for name in names]
    missing = [name for name, _, text in rows if not (text or "").strip()]
    if missing:
        raise RuntimeError(f"tables without a description: {', '.join(missing)}")
    return spark.createDataFrame(rows, "table_name STRING, layer STRING, description STRING")


def conservation_report(spark: SparkSession, paths: RefreshRoot) -> DataFrame:
    """Per feed: bronze rows against the rows written to silver and quarantine."""
    frames = []
    for feed in FEEDS:
        b = read_bronze(spark, paths, feed).agg(F.count(F.lit(1)).alias("bronze_rows"))
        s = spark.read.parquet(paths.silver(feed)).agg(F.count(F.lit(1)).alias("silver_rows"))
        q = streams.read_layer(spark, paths.quarantine(feed)).agg(F.count(F.lit(1)).alias("quarantine_rows"))
        stacked = (
            b.select("bronze_rows", F.lit(None).cast("bigint").alias("silver_rows"), F.lit(None).cast("bigint").alias("quarantine_rows"))
            .unionByName(s.select(F.lit(None).cast("bigint").alias("bronze_rows"), "silver_rows", F.lit(None).cast("bigint").alias("quarantine_rows")))
            .unionByName(q.select(F.lit(None).cast("bigint").alias("bronze_rows"), F.lit(None).cast("bigint").alias("silver_rows"), "quarantine_rows"))
        )
        frames.append(
            stacked.agg(*[F.max(c).cast("bigint").alias(c) for c in ("bronze_rows", "silver_rows", "quarantine_rows")])
            .select(F.lit(feed).alias("feed"), "*")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("balanced", F.col("bronze_rows") == F.col("silver_rows") + F.col("quarantine_rows"))


def refresh_silver_gold(spark: SparkSession, paths: RefreshRoot, as_of=None) -> None:
    """Recompute silver and gold from all of bronze, then run both checks."""
    silver = _write_silver(spark, paths, as_of)
    _write_gold(spark, paths, silver, as_of)
    describe_layers(spark, paths)
    table_descriptions(spark, paths)
    check_gold_metadata(spark, paths)
    quality.assert_balanced(conservation_report(spark, paths))


def table_counts(spark: SparkSession, paths: RefreshRoot) -> DataFrame:
    """One row per written table: name and row count."""
    frames = []
    for feed in FEEDS:
        frames.append(read_bronze(spark, paths, feed).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(f"bronze_{feed}").alias("table_name"), "row_count"))
        frames.append(spark.read.parquet(paths.silver(feed)).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(f"silver_{feed}").alias("table_name"), "row_count"))
        frames.append(streams.read_layer(spark, paths.quarantine(feed)).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(f"quarantine_{feed}").alias("table_name"), "row_count"))
    for name in GOLD_TABLES:
        frames.append(spark.read.parquet(paths.table(name)).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", F.col("row_count").cast("bigint"))


def full_refresh(spark: SparkSession, source_root: str, out_root: str | None = None, as_of=None) -> RefreshRoot:
    """Build every layer from the stored feed tables under ``source_root`` into a new root."""
    configure(spark)
    paths = RefreshRoot(out_root or new_run_folder(spark, "refresh"))
    # The four feeds' streams are independent: each stage starts them together.
    streams.run_all([
        streams.bronze_from_table(
            spark, source_root, feed, f"{paths.bronze(feed)}/{SEED_SOURCE}",
            paths.checkpoint(f"bronze_{feed}_{SEED_SOURCE}"),
        )
        for feed in FEEDS
    ])
    streams.run_all([_start_quarantine(spark, paths, feed, SEED_SOURCE, with_lines=False) for feed in FEEDS])
    refresh_silver_gold(spark, paths, as_of)
    mark_complete(spark, paths)
    return paths


COMPLETE_MARKER = "_refresh_complete"


def mark_complete(spark: SparkSession, paths: RefreshRoot) -> None:
    """Record that every layer of the root was written and both checks passed."""
    spark.range(1).select(F.current_timestamp().alias("completed_at")).write.mode("overwrite").json(
        paths.table(COMPLETE_MARKER)
    )


def is_complete(spark: SparkSession, paths: RefreshRoot) -> bool:
    """True when a full refresh of this root finished (its marker was written)."""
    try:
        return spark.read.json(paths.table(COMPLETE_MARKER)).limit(1).count() == 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def ingest_landing_batch(spark: SparkSession, paths: RefreshRoot, lines: DataFrame) -> None:
    """Append newly landed lines (a stream of lines of all feeds) to bronze and quarantine.

    ``lines`` is a streaming DataFrame of landed lines; the checkpoints of the
    landing source make a rerun read only lines that arrived since the last run.
    """
    streams.run_all([
        streams.bronze_from_lines(
            lines, feed, f"{paths.bronze(feed)}/{LANDING_SOURCE}",
            paths.checkpoint(f"bronze_{feed}_{LANDING_SOURCE}"),
        )
        for feed in FEEDS
    ])
    streams.run_all([_start_quarantine(spark, paths, feed, LANDING_SOURCE, with_lines=True) for feed in FEEDS])


def stream_lines_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of landed lines, read as an append-only stream of its files."""
    from gridlake.sources.tables import stream_table

    return stream_table(
        spark, root, "landing_lines",
        "file_path STRING, line_no BIGINT, feed STRING, batch STRING, file_modified_at TIMESTAMP, value STRING",
        streams.MAX_FILES_PER_TRIGGER,
    )


def new_batch_checks(spark: SparkSession, paths: RefreshRoot) -> DataFrame:
    """Business checks that a batch arrived: newest scorecard day, its outages, quarantine, batch."""
    kpis = spark.read.parquet(paths.table("gold_executive_kpis"))
    newest = kpis.select(F.max("metric_date")).scalar()
    latest = kpis.where(F.col("metric_date") == newest).agg(
        F.date_format(F.max("metric_date"), "yyyy-MM-dd").alias("latest_gold_date"),
        F.sum("outage_count").cast("string").alias("latest_day_outages"),
    )
    quarantined = streams.read_layer(spark, paths.quarantine("meter_readings")).agg(
        F.count(F.lit(1)).cast("string").alias("quarantined_meter_rows")
    )
    batch = spark.read.parquet(paths.silver("meter_readings")).agg(F.max("batch_id").alias("latest_batch_id"))
    stacked = latest.select(F.expr("stack(2, 'latest_gold_date', latest_gold_date, 'latest_day_outages', latest_day_outages) as (check_name, check_value)"))
    stacked = stacked.unionByName(quarantined.select(F.lit("quarantined_meter_rows").alias("check_name"), F.col("quarantined_meter_rows").alias("check_value")))
    stacked = stacked.unionByName(batch.select(F.lit("latest_batch_id").alias("check_name"), F.col("latest_batch_id").alias("check_value")))
    return stacked


def parsed_landing(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Bronze rows of one feed parsed from the stored landed lines (batch read)."""
    return landing.parse_lines(landing.feed_lines(read_table(spark, root, "landing_lines"), feed), feed)


def land_parsed(spark: SparkSession, root: str, feed: str, bronze_path: str) -> DataFrame:
    """Parse the stored landed lines of a feed into a bronze folder (by batch) and read it back.

    Validation then reads written rows, so each line is parsed exactly once.
    """
    parsed_landing(spark, root, feed).write.partitionBy("batch").parquet(bronze_path)
    return spark.read.parquet(bronze_path)


def data_freshness(
    spark: SparkSession, paths: RefreshRoot, as_of=None, fresh_hours: int = 4, more: dict[str, str] | None = None,
) -> DataFrame:
    """Each gold table with its last change, Fresh within ``fresh_hours`` of ``as_of``, newest first.

    ``more`` maps the names of gold tables kept outside the refresh root to their paths.
    The last change is the newest modification time of the table's data files, read
    from the file listing (``_metadata``) without scanning rows.
    """
    from gridlake.functions.columns import timestamp_value

    now = F.current_timestamp() if as_of is None else timestamp_value(as_of)
    frames = [
        spark.read.parquet(path)
        .select(F.col("_metadata.file_modification_time").alias("t"))
        .agg(F.max("t").alias("last_altered"))
        .select(F.lit(name).alias("table_name"), "last_altered")
        for name, path in ({name: paths.table(name) for name in GOLD_TABLES} | (more or {})).items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    fresh = F.col("last_altered") >= now - F.expr(f"INTERVAL {int(fresh_hours)} HOURS")
    return out.select(
        "table_name",
        "last_altered",
        F.when(fresh, "Fresh").otherwise("Stale").alias("status"),
    ).orderBy(F.col("last_altered").desc(), "table_name")
