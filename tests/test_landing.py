"""Landed JSON lines: parsing against a plain-Python reading, streams, export round trip."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from gridlake import queries as q
from gridlake.feeds import FEEDS
from gridlake.sources import landing
from gridlake.streaming import streams

LINES_DDL = "file_path STRING, line_no BIGINT, feed STRING, batch STRING, file_modified_at TIMESTAMP, value STRING"
STAMP = datetime(2026, 9, 1, 1, 0)


def _convert(value, sql_type):
    """(converted value, ok) for one JSON value and a declared type, by plain Python rules."""
    t = sql_type.upper()
    if t == "STRING":
        return (value if isinstance(value, str) else json.dumps(value)), True
    if t == "BOOLEAN":
        return (value, True) if isinstance(value, bool) else (None, False)
    if isinstance(value, bool):
        return None, False
    if t == "INT":
        try:
            d = Decimal(str(value))
        except InvalidOperation:
            return None, False
        return (int(d), True) if d == d.to_integral_value() and abs(d) < 2**31 else (None, False)
    if t.startswith("DECIMAL"):
        p, s = (int(x) for x in t[8:-1].split(","))
        try:
            d = Decimal(str(value)).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None, False
        return (d, True) if len(d.as_tuple().digits) - max(0, -d.as_tuple().exponent) <= p - s else (None, False)
    if t == "TIMESTAMP":
        if not isinstance(value, str):
            return None, False
        try:
            ts = datetime.fromisoformat(value.replace("Z", "+00:00"))
        except ValueError:
            return None, False
        if ts.tzinfo is not None:
            ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
        return ts, True
    raise AssertionError(t)


def _no_json(name):
    raise ValueError(f"{name} is not JSON")


def brute_parse(line: str, feed: str):
    """Typed values and rescue object of one line, or None for a blank line."""
    spec = FEEDS[feed]
    if line is None or not line.strip():
        return None
    try:
        obj = json.loads(line, parse_constant=_no_json)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {n: None for n, _ in spec.declared_columns}, line
    typed, rescued = {}, {}
    for name, sql_type in spec.declared_columns:
        raw = obj.get(name)
        if raw is None:
            typed[name] = None
            continue
        value, ok = _convert(raw, sql_type)
        typed[name] = value if ok else None
        if not ok:
            rescued[name] = raw
    declared = {n for n, _ in spec.declared_columns}
    rescued.update({k: v for k, v in obj.items() if k not in declared})
    return typed, (rescued or None)


def _compare(spark, lines_df, feed):
    got = landing.parse_lines(lines_df, feed).collect()
    src = {(r["file_path"], r["line_no"]): r["value"] for r in lines_df.collect()}
    expected = {k: brute_parse(v, feed) for k, v in src.items()}
    expected = {k: v for k, v in expected.items() if v is not None}
    assert len(got) == len(expected)
    for row in got:
        typed, rescued = expected[(row["_source_file"], row["_line_no"])]
        for name, value in typed.items():
            assert row[name] == value, (name, row[name], value)
        if rescued is None:
            assert row["_rescued_data"] is None
        elif isinstance(rescued, str):
            assert row["_rescued_data"] == rescued
        else:
            assert json.loads(row["_rescued_data"]) == json.loads(json.dumps(rescued, default=str))


def test_parse_made_up_lines_matches_plain_python(spark):
    # Made-up landed lines covering each way a line can be dirty.
    values = [
        '{"reading_id":"R1","asset_id":"A","demand_mw":1.0005,"voltage_kv":12,"outage_flag":false,'
        '"reading_ts":"2026-08-31T13:30:00.000Z","capacity_mw":18.07}',
        '{"reading_id":"R2","demand_mw":"oops","voltage_kv":null}',
        '{"reading_id":"R3","meter_firmware":"7.2.0","extra":{"x":[1,2]}}',
        '{"reading_id":"R4","reading_ts":"not a time","outage_flag":"maybe"}',
        "{bad",
        '{"reading_id":"R5","demand_mw":',
        "",
        "   ",
        "[1,2,3]",
        '"just text"',
        '{"reading_id":"R6","demand_mw":"12.5","capacity_mw":123456789012.5}',
        '{"Reading_ID":"R7"}',
        '{"reading_id":"R8","demand_mw":NaN}',
        '{"reading_id":"R9","extra":[-Infinity]}',
        '{"reading_id":"NaN","source_system":"Infinity"}',
    ]
    rows = [("f1.json", i, "meter_readings", "b1", STAMP, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, LINES_DDL)
    _compare(spark, df, "meter_readings")


def test_parse_integer_fields(spark):
    values = ['{"outage_id":"O1","duration_minutes":12.5,"customers_affected":"n/a"}',
              '{"outage_id":"O2","duration_minutes":12.0,"customers_affected":7}']
    df = spark.createDataFrame([("f", i, "outage_events", "b", STAMP, v) for i, v in enumerate(values)], LINES_DDL)
    _compare(spark, df, "outage_events")
    got = {r["outage_id"]: r for r in landing.parse_lines(df, "outage_events").collect()}
    assert got["O1"]["duration_minutes"] is None and got["O2"]["duration_minutes"] == 12


def test_parse_stored_lines_of_every_feed(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/landing_lines.parquet")
    for feed in FEEDS:
        _compare(spark, landing.feed_lines(lines, feed), feed)


def test_file_stream_resumes_without_loss_or_repeat(spark, scratch):
    land = f"{scratch}/landing"
    bronze, ckpt = f"{scratch}/bronze", f"{scratch}/ckpt"
    first = os.path.join(land, "meter_readings", "batch=b1")
    os.makedirs(first)
    with open(os.path.join(first, "part-0.json"), "w") as fh:
        fh.write('{"reading_id":"R1","demand_mw":1.5}\n{"reading_id":"R2","bogus":1}\n\n{bad\n')
    lines = landing.read_landing_files(spark, land, "meter_readings", stream=True)
    streams.run(streams.bronze_from_lines(lines, "meter_readings", bronze, ckpt))
    assert spark.read.parquet(bronze).count() == 3
    # A rerun with nothing new writes nothing; a new file is picked up alone.
    streams.run(streams.bronze_from_lines(
        landing.read_landing_files(spark, land, "meter_readings", stream=True), "meter_readings", bronze, ckpt))
    assert spark.read.parquet(bronze).count() == 3
    second = os.path.join(land, "meter_readings", "batch=b2")
    os.makedirs(second)
    with open(os.path.join(second, "part-0.json"), "w") as fh:
        fh.write('{"reading_id":"R3"}\n{"reading_id":"R3"}\n')
    streams.run(streams.bronze_from_lines(
        landing.read_landing_files(spark, land, "meter_readings", stream=True), "meter_readings", bronze, ckpt))
    out = spark.read.parquet(bronze)
    assert out.count() == 5
    assert sorted(r["_line_no"] for r in out.where(F.col("batch") == "b1").collect()) == [0, 1, 3]
    assert out.where(F.col("reading_id") == "R3").count() == 2


def test_export_round_trip(spark, small_dir, scratch):
    tables = {feed: spark.read.parquet(f"{small_dir}/{feed}.parquet") for feed in FEEDS}
    landing.export_landing(tables, scratch)
    report = landing.export_landing(tables, scratch)  # a rerun replaces batch folders, never appends
    landed = {(r["feed"], r["batch_id"]): r["rows_landed"] for r in report.collect()}
    for feed, df in tables.items():
        cols = [n for n, _ in FEEDS[feed].declared_columns]
        back = landing.read_landing_typed(spark, scratch, feed).select(*cols)
        assert back.exceptAll(df.select(*cols)).count() == 0
        assert df.select(*cols).exceptAll(back).count() == 0
        for batch, rows in Counter(r["batch_id"] for r in back.select("batch_id").collect()).items():
            assert landed.pop((feed, batch)) == rows
        for folder in os.scandir(f"{scratch}/{feed}"):
            if folder.is_dir():
                assert len([f for f in os.listdir(folder) if f.endswith(".json")]) == 1
    assert not landed


def test_lines_of_split_files_keep_their_numbers(spark, scratch):
    want = set()
    for batch, files in {"b1": 2, "b2": 1}.items():
        folder = os.path.join(scratch, "meter_readings", f"batch={batch}")
        os.makedirs(folder)
        for f in range(files):
            lines = [f"{batch} {f} {i} " + "x" * (i * 7919 % 300) if i % 11 else "" for i in range(3000 * (f + 1))]
            want |= {(batch, f"part-{f}.json", i, line) for i, line in enumerate(lines)}
            with open(os.path.join(folder, f"part-{f}.json"), "w") as fh:
                fh.write("\n".join(lines) + "\n" * (f == 0))
    # An empty file has no lines.
    open(os.path.join(scratch, "meter_readings", "batch=b2", "part-9.json"), "w").close()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        lines = landing.read_landing_files(spark, scratch, "meter_readings")
        assert lines.select(F.spark_partition_id()).distinct().count() > 1
        found = lambda df: [(r["batch"], os.path.basename(r["file_path"]), r["line_no"], r["value"]) for r in df.collect()]
        rows = found(lines)
        assert len(rows) == len(want) and set(rows) == want
        # A filter on the result doesn't change the numbers.
        assert set(found(lines.where("batch = 'b2'"))) == {w for w in want if w[0] == "b2"}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_file_mode_reads_every_line(spark, scratch):
    folder = os.path.join(scratch, "meter_readings", "batch=b1")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write('{"reading_id":"R1"}\n{"reading_id":"R2"}\n\n{bad\n')
    lines = landing.read_landing_files(spark, scratch, "meter_readings", line_numbers=False)
    rows = landing.parse_lines(lines, "meter_readings").collect()
    assert sorted(r["reading_id"] or "" for r in rows) == ["", "R1", "R2"]
    assert all(r["_line_no"] is None and r["batch"] == "b1" for r in rows)


def test_table_stream_rerun_adds_nothing(spark, small_dir, scratch):
    bronze, ckpt = f"{scratch}/bronze", f"{scratch}/ckpt"
    for _ in range(2):
        streams.run(streams.bronze_from_table(spark, small_dir, "meter_readings", bronze, ckpt))
    source = spark.read.parquet(f"{small_dir}/meter_readings.parquet")
    out = spark.read.parquet(bronze).drop("_ingested_at")
    assert out.exceptAll(source).count() == 0 and source.exceptAll(out).count() == 0


def test_bronze_readings_are_not_appended_again(spark, small_dir):
    first = q.bronze_readings_stream(spark, small_dir)
    stamps = first.select("_ingested_at").distinct().collect()
    again = q.bronze_readings_stream(spark, small_dir)
    assert again.count() == spark.read.parquet(f"{small_dir}/meter_readings.parquet").count()
    assert again.select("_ingested_at").distinct().collect() == stamps


def test_parse_matches_duckdb_json_reading(spark, odd_dir):
    from gridlake.operators.ingest_sql import INGEST_SQL
    from tests.duck import connect, norm

    con = connect(odd_dir)
    lines = spark.read.parquet(f"{odd_dir}/landing_lines.parquet")
    for feed in FEEDS:
        got = landing.parse_lines(landing.feed_lines(lines, feed), feed)
        cols = [n for n, _ in FEEDS[feed].declared_columns]
        got = got.select(*cols, "_source_file", "_line_no", "_source_modified_at", "batch",
                         F.col("_rescued_data").isNotNull().alias("rescued"))
        want = con.execute(INGEST_SQL[feed]).fetchall()
        assert Counter(tuple(norm(v) for v in r) for r in got.collect()) == Counter(tuple(norm(v) for v in r) for r in want)


def test_bounded_micro_batches_take_every_file(spark, scratch):
    land, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    for b in range(3):
        folder = os.path.join(land, "outage_events", f"batch=b{b}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.json"), "w") as fh:
            fh.write(f'{{"outage_id":"O{b}","duration_minutes":5}}\n')
    lines = landing.read_landing_files(spark, land, "outage_events", stream=True, max_files_per_trigger=1)
    query = streams.run(streams.bronze_from_lines(lines, "outage_events", bronze, ckpt))
    assert spark.read.parquet(bronze).count() == 3
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 3
