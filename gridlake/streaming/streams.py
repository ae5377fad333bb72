"""Append-only streams of the layered refresh, each with its own checkpoint.

Every stream runs with ``trigger(availableNow=True)``: it processes all files that
are new since its checkpoint, commits, and stops. Sinks are Parquet folders written
by Spark's file sink, whose commit log (``_spark_metadata``) makes each micro-batch
visible exactly once; readers must read a sink folder through Spark so that files of
an uncommitted attempt are never seen. Restarting a stream after a stop resumes from
its last committed offsets: nothing is lost and nothing is written twice.

A table of the layered store (bronze, quarantine) is a folder holding one sink per
source (``<table>/<source>``), so new sources can be added without touching the
checkpoints of existing ones; ``read_layer`` unions them.

Quarantine streams store the rejected rows of each micro-batch together with its rule
counts, both under the micro-batch's number. A micro-batch that is repeated after a stop
takes the place of its first attempt, so no row and no count is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake.feeds import FEEDS, FeedSpec
from gridlake.operators import quality
from gridlake.plans.journal import complete_versions, new_version, subfolders
from gridlake.sources import landing
from gridlake.sources.tables import stream_table

# Files per micro-batch: a first run over a large backlog proceeds in bounded steps.
MAX_FILES_PER_TRIGGER = 1000


RULE_COUNTS = "stage STRING, micro_batch BIGINT, feed STRING, rule STRING, failed_rows BIGINT, total_rows BIGINT, recorded_at TIMESTAMP"


def _sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
          name: str | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now stream to finish; raise its failure if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
    return query


def run_all(queries: list[StreamingQuery]) -> list[StreamingQuery]:
    """Wait for several independent available-now streams started together."""
    for q in queries:
        q.awaitTermination()
    failed = [f"{q.name or q.id}: {q.exception()}" for q in queries if q.exception() is not None]
    if failed:
        raise RuntimeError("streams failed: " + "; ".join(failed))
    return queries


def bronze_from_table(spark: SparkSession, source_root: str, feed: str, bronze_path: str,
                      checkpoint: str) -> StreamingQuery:
    """Append the files of a stored feed table to bronze, unchanged, stamped with ``_ingested_at``."""
    spec = FEEDS[feed]
    rows = stream_table(spark, source_root, feed, spec.bronze_ddl(), MAX_FILES_PER_TRIGGER)
    rows = rows.select(*[n for n, _ in spec.bronze_columns]).withColumn("_ingested_at", F.current_timestamp())
    return _sink(rows, bronze_path, checkpoint, name=f"bronze_{feed}")


def bronze_from_lines(lines: DataFrame, feed: str, bronze_path: str, checkpoint: str) -> StreamingQuery:
    """Parse a stream of landed lines of one feed and append them to bronze, by batch."""
    rows = landing.parse_lines(landing.feed_lines(lines, feed), feed)
    return _sink(rows, bronze_path, checkpoint, partition_by=["batch"], name=f"ingest_{feed}")


def quarantine_from_bronze(spark: SparkSession, bronze_path: str, feed: str, quarantine_path: str, counts_path: str,
                           checkpoint: str, schema, source: str) -> StreamingQuery:
    """Stream the rejected rows of a bronze sink into quarantine with their reason, and count broken rules.

    The counts are observed while the rejected rows are written, in one pass over the
    micro-batch: one row for each rule of the feed.
    """
    spec: FeedSpec = FEEDS[feed]

    def store(rows: DataFrame, number: int) -> None:
        seen = Observation()
        quality.quarantine(rows.observe(seen, *quality.expectation_columns(spec)), spec).write.parquet(new_version(quarantine_path, number))
        found = seen.get
        counts = [(f"quarantine_stream_{source}", number, feed, rule, found[rule], found["__total"]) for rule, _ in spec.expectations]
        counts = rows.sparkSession.createDataFrame(counts, RULE_COUNTS.rsplit(",", 1)[0]).withColumn("recorded_at", F.current_timestamp())
        counts.coalesce(1).write.parquet(new_version(counts_path, number))

    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER).parquet(bronze_path)
    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.queryName(f"quarantine_{feed}").start()


def read_rule_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The rule counts of all micro-batches whose streams keep them in folders of ``table_path``."""
    folders = [f for name in subfolders(spark, table_path) for f in complete_versions(spark, f"{table_path}/{name}").values()]
    return spark.read.schema(RULE_COUNTS).parquet(*folders) if folders else spark.createDataFrame([], RULE_COUNTS)


def sources_of(spark: SparkSession, table_path: str) -> list[str]:
    """Sink folders of one layered table (one per source), in name order."""
    return [f"{table_path}/{n}" for n in sorted(subfolders(spark, table_path)) if not n.startswith(("_", "."))]


def read_layer(spark: SparkSession, table_path: str, columns: list[str] | None = None) -> DataFrame:
    """A layered table: the union of its source sinks, each read through its commit log or by micro-batch."""
    frames = [spark.read.parquet(*(complete_versions(spark, p).values() or [p])) for p in sources_of(spark, table_path)]
    if not frames:
        raise FileNotFoundError(table_path)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*columns) if columns else out

