"""Landing feeds: raw JSON lines into typed bronze rows that keep what did not fit.

A landed line is parsed once into a map from key to semi-structured JSON value
(``from_json`` to ``map<string,variant>``), then each declared column is read from
it with a typed, non-failing conversion (``try_variant_get``). Whatever does not fit is kept, with its original JSON type,
in ``_rescued_data``:

* a declared field whose value does not convert exactly (``"oops"`` for a number,
  a fraction for an integer) is null in its column and kept in the rescue object;
* a field that is not declared is kept in the rescue object;
* a line that is not a JSON object leaves every declared column null and is kept
  whole.

Empty or blank lines are not rows. Decimals are rounded half away from zero to the
declared scale. Everything is a column expression, so parsing runs inside the
scan's task without any Python on the executors, for a batch of lines as well as
for a stream.

Lines arrive as a DataFrame with ``file_path``, ``line_no``, ``value``,
``file_modified_at`` and ``batch``: either read from the landing folder
(``read_landing_files``) or from a stored table of lines.

The parsed rows are meant to be written (the bronze table) and read back by the
validation step. Catalyst pushes a filter over many parsed columns down into the
parsing projection and evaluates the parse once per referenced column, so rules are
not applied to this DataFrame directly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.feeds import FEEDS, FeedSpec

#: A date with at least hours and minutes, as ISO 8601 writes them.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
INTEGRAL = {"INT", "BIGINT", "SMALLINT", "TINYINT"}
#: Options under which only standard JSON is read.
JSON_ONLY = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column, value_type: str) -> Column:
    """``text`` as a map if it is exactly one JSON object, else null.

    The text is read as the only element of an array within an object whose last field
    must still be found, so text after the object, a second object or an unclosed one
    makes the whole invalid. ``NaN`` and ``Infinity`` are not JSON and do so too.
    """
    shape = f"struct<one:array<map<string,{value_type}>>,end:int>"
    whole = F.from_json(F.concat(F.lit('{"one":['), text, F.lit('],"end":1}')), shape, JSON_ONLY)
    return F.when((whole["end"] == 1) & (F.size(whole["one"]) == 1), whole["one"][0])


def _typed(raw: Column, sql_type: str) -> Column:
    """A field's JSON value (variant) in the declared type; null when it does not convert exactly."""
    value = F.try_variant_get(raw, "$", sql_type.lower())
    if sql_type.upper() in INTEGRAL:
        # An integer column takes a number only when it has no fractional part.
        wide = F.try_variant_get(raw, "$", "decimal(38,9)")
        value = F.when(wide.isNull() | (wide == value), value)
    if sql_type.upper() == "TIMESTAMP":
        value = F.when(F.try_variant_get(raw, "$", "string").rlike(ISO_TIMESTAMP), value)
    elif sql_type.upper() not in ("BOOLEAN", "STRING"):
        value = F.when(F.schema_of_variant(raw) != "BOOLEAN", value)
    return value.cast(sql_type.lower())


def parse_lines(lines: DataFrame, spec: FeedSpec | str) -> DataFrame:
    """Typed bronze rows of one feed from its landed lines (batch or streaming).

    The work is split over three projections -- parse, look up each declared field,
    convert each field -- so that every lookup and conversion is computed once per
    row and then only referenced (Catalyst keeps projections apart when merging
    them would repeat costly expressions).
    """
    spec = FEEDS[spec] if isinstance(spec, str) else spec
    text = F.col("value")
    rows = lines.where(text.isNotNull() & (text.rlike(r"\S")))
    # One parse per line into key -> JSON value; null for anything but a JSON object.
    # A key repeated within a line keeps its last value, as JSON readers do.
    lines.sparkSession.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    keep = ["file_path", "line_no", "file_modified_at", "batch", "value"]
    rows = rows.select(*keep, json_object(text, "variant").alias("__m"))

    declared = [name for name, _ in spec.declared_columns]
    raw = {n: f"__r_{i}" for i, n in enumerate(declared)}
    val = {n: f"__t_{i}" for i, n in enumerate(declared)}
    rows = rows.select(*keep, "__m", *[F.try_element_at(F.col("__m"), F.lit(n)).alias(raw[n]) for n in declared])
    rows = rows.select(
        *keep, "__m", *raw.values(),
        *[_typed(F.col(raw[n]), t).alias(val[n]) for n, t in spec.declared_columns],
    )

    failed = []
    for name in declared:
        r, v = F.col(raw[name]), F.col(val[name])
        bad = r.isNotNull() & ~F.is_variant_null(r) & v.isNull()
        # A declared field that did not convert keeps its original JSON value.
        failed.append(F.when(bad, F.struct(F.lit(name).alias("key"), r.alias("value"))))

    # Rescue object: undeclared keys (a lambda over a constant list only) plus the
    # declared keys that failed (an array built once per row, nulls dropped).
    m = F.col("__m")
    declared_arr = F.array(*[F.lit(n) for n in declared])
    unknown = F.map_filter(m, lambda k, _: ~F.array_contains(declared_arr, k))
    kept = F.map_concat(unknown, F.map_from_entries(F.array_compact(F.array(*failed))))
    rescued = F.when(m.isNull(), text).when(F.size(kept) > 0, F.to_json(kept))
    return rows.select(
        *[F.col(val[n]).alias(n) for n in declared],
        rescued.alias("_rescued_data"),
        F.col("file_path").alias("_source_file"),
        F.col("line_no").cast("bigint").alias("_line_no"),
        F.col("file_modified_at").alias("_source_modified_at"),
        F.col("batch"),
        F.current_timestamp().alias("_ingested_at"),
    )


def feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """The landed lines of one feed from a table of lines of all feeds."""
    return lines.where(F.col("feed") == F.lit(feed))


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """``line_no`` from the lines before the byte range of each line, and its place in the range.

    ``lines`` are scanned twice, the first time only to count the lines of each range.
    ``monotonically_increasing_id`` also keeps later filters out of both scans, so both
    split the files alike.
    """
    lines = lines.withColumn("at", F.monotonically_increasing_id())
    ranges = lines.groupBy("file_path", "range_start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_path").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("file_path", "range_start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(ranges, ["file_path", "range_start"]).withColumn("line_no", F.col("at") + F.col("shift"))


def read_landing_files(spark: SparkSession, landing_root: str, feed: str, stream: bool = False,
                       line_numbers: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the JSON files under ``<landing_root>/<feed>/batch=<id>/``, numbered from 0.

    Large files are split over many tasks. ``line_numbers`` costs a second scan that counts
    lines; without, ``line_no`` is null. ``batch`` comes from the folder name. With
    ``stream=True`` the result is an append-only stream that picks up new files on each
    trigger; a stream can't count ahead, so with ``line_numbers`` it reads each file whole
    (a file is then one task and must stay under 2 GB).
    """
    reader = spark.readStream if stream else spark.read
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    whole = stream and line_numbers
    found = reader.format("text").options(wholetext=whole, lineSep="\n").load(f"{landing_root.rstrip('/')}/{feed}")
    origin = [
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
        F.col("batch").cast("string").alias("batch"),
        F.lit(feed).alias("feed"),
    ]
    if whole:
        lines = F.split(F.regexp_replace(F.col("value"), r"\n$", ""), "\n")
        found = found.select(*origin, F.posexplode(lines).alias("line_no", "value"))
    elif line_numbers:
        found = _with_line_numbers(found.select(*origin, F.col("_metadata.file_block_start").alias("range_start"), "value"))
    else:
        found = found.select(*origin, F.lit(None).alias("line_no"), "value")
    return found.select("file_path", F.col("line_no").cast("bigint"), "feed", "batch", "file_modified_at", "value")


# Timestamps in landing files: ISO-8601 with microseconds and the UTC offset.
LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_landing(tables: dict[str, DataFrame], landing_root: str) -> DataFrame:
    """Write each feed table as JSON lines under ``<landing_root>/<feed>/batch=<batch_id>/``.

    Each row becomes one line holding its declared columns (data columns plus
    ``ingest_ts``, ``source_system`` and ``batch_id``); repeated rows are written
    repeatedly. Batch folders are replaced, never appended to: a rerun overwrites
    exactly the batches it writes (dynamic partition overwrite), other batches stay.
    Rows are brought together by batch, so a small batch is one file; adaptive execution
    deals a large one over several tasks.

    Returns the lines landed per feed and batch: feed, batch_id, rows_landed. They are
    counted in the tables, without reading the files back, and must agree with the number
    of lines written.
    """
    return reduce(DataFrame.unionByName, [_export_feed(df, feed, landing_root) for feed, df in tables.items()])


def _export_feed(df: DataFrame, feed: str, landing_root: str) -> DataFrame:
    lines = Observation()
    out = df.select(*[n for n, _ in FEEDS[feed].declared_columns], F.col("batch_id").alias("batch"))
    (
        out.hint("rebalance", F.col("batch")).observe(lines, F.count(F.lit(1)).alias("written"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("timestampFormat", LANDING_TIMESTAMP_FORMAT)
        .partitionBy("batch")
        .json(f"{landing_root.rstrip('/')}/{feed}")
    )
    landed = df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_landed"))
    rows = df.count()
    if lines.get["written"] != rows:
        raise RuntimeError(f"{feed}: {lines.get['written']} lines were written for {rows} rows; did the table change meanwhile?")
    return landed.select(F.lit(feed).alias("feed"), "batch_id", "rows_landed")


def read_landing_typed(spark: SparkSession, landing_root: str, feed: str) -> DataFrame:
    """Landed JSON files of one feed read back with the declared schema."""
    spec = FEEDS[feed]
    ddl = ", ".join(f"`{n}` {t}" for n, t in spec.declared_columns) + ", `batch` STRING"
    return (
        spark.read.schema(ddl)
        .option("timestampFormat", LANDING_TIMESTAMP_FORMAT)
        .json(f"{landing_root.rstrip('/')}/{feed}")
    )
