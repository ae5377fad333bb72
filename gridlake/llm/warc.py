"""Write web pages to WARC archives and read archives in parallel by byte ranges.

Every record is a gzip member of its own, so an archive can be entered at any member. A
reading task gets a byte range, looks for the gzip magic number in it, takes a candidate
as a record if it decodes to a WARC header, and then reads on from member to member. It
owns the records that start in its range and reads the last of them to its end.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.frames import run_folder, spread_join, written
from gridlake.llm.storage import byte_ranges, new_file, open_store

ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 16 << 20
_MAGIC = b"\x1f\x8b\x08"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def with_first_copies(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` (key, payload, ...) with ``first``: the least key with the same payload, if that is another row.

    Payloads under ``least_bytes`` count as unlike any other. Null payloads are empty.
    """
    size, digest = F.coalesce(F.octet_length(payload), F.lit(0)), F.sha2(F.coalesce(F.col(payload), F.lit("")), 256)
    digests = pages.withColumn("digest", F.when(size >= least_bytes, digest))
    firsts = digests.where("digest is not null").groupBy("digest").agg(F.min(key).alias("first"), F.count("*").alias("copies"))
    found = spread_join(digests, firsts.where("copies > 1").drop("copies"), ["digest"], F.col(key), "left")
    return found.withColumn("first", F.when(F.col("first") != F.col(key), F.col("first"))).drop("digest")


def _record(page: dict, date: str) -> bytes:
    payload = (page["payload"] or "").encode()
    revisit = page["first"] is not None
    block = _HTTP if revisit else _HTTP + payload
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"] or "about:blank")
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['key']}>", "WARC-Date": date,
        "WARC-Target-URI": uri, "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Payload-Length": str(len(payload)), "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['first']}>", "WARC-Profile": _SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write key, url, payload and first (see ``with_first_copies``) as records; returns file and length.

    A page with another page as ``first`` becomes a revisit record without payload. Files
    of task attempts that failed stay behind but no row names them.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(page, date) for b in batches for i in range(0, b.num_rows, 256) for page in b.slice(i, 256).to_pylist())
        record = next(records, None)
        while record is not None:
            with new_file(folder, ".warc.gz") as (name, out):
                size = 0
                while record is not None and size < archive_bytes:
                    out.write(record)
                    size, record = size + len(record), next(records, None)
            yield pa.RecordBatch.from_pylist([{"file": name, "length": size}])

    return pages.select(F.col("key").cast("string"), "url", "payload", F.col("first").cast("string")).mapInArrow(write, "file string, length long")


def _member(source, at: int, first: bytes) -> tuple[bytes, int]:
    """The decoded gzip member that starts at ``at``, and where it ends."""
    decoder, out, data = zlib.decompressobj(31), [], first
    while True:
        out.append(decoder.decompress(data))
        at += len(data) - len(decoder.unused_data)
        if decoder.eof:
            return b"".join(out), at
        source.seek(at)
        data = source.read(1 << 20)
        if not data:
            raise EOFError("the archive ends within a record")


def _is_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 64).startswith(b"WARC/1.")
    except zlib.error:
        return False


def records_in_range(source, start: int, end: int) -> Iterator[dict]:
    """The records of the open archive ``source`` that start in ``[start, end)``."""
    source.seek(start)
    data, at = source.read(end - start + 1024), 0
    while at < end - start:
        if not data.startswith(_MAGIC, at) or not _is_record(data[at:at + 1024]):
            at = data.find(_MAGIC, at + 1)
            if at < 0:
                return
            continue
        record, stop = _member(source, start + at, data[at:at + (64 << 10)])
        yield _parsed(record)
        at = stop - start


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    block = rest[:int(fields["content-length"])]
    revisit = fields["warc-type"] == "revisit"
    payload = None if revisit else block.partition(b"\r\n\r\n")[2]
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
    return {
        "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None, "payload_digest": digest,
        "payload_bytes": int(fields["warc-payload-length"]) if revisit else len(payload), "payload": payload,
    }


def read_archives(files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives in ``folder`` that ``files`` (file, length) lists.

    Revisit records have no payload; their digest and size are those of the payload that
    they refer to. An empty archive gives no rows.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with store.open_input_file(f"{path}/{part['file']}") as source:
                    rows, held = [], 0
                    for row in records_in_range(source, part["start"], min(part["start"] + range_bytes, part["length"])):
                        rows.append(row)
                        held += len(row["payload"] or b"")
                        if held > 4 << 20 or len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)

    shape = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    return byte_ranges(files, range_bytes).mapInArrow(read, shape)


def archive_round_trip(pages: DataFrame, key: str = "page_id", payload: str = "html") -> DataFrame:
    """Archive all pages, read the archives back and list the record of every page."""
    folder = run_folder(pages.sparkSession, "warc")
    rows = with_first_copies(pages.select(F.col(key).alias("key"), "url", F.col(payload).alias("payload")), "key", "payload")
    files = written(write_archives(rows, folder), "warc-files")
    kind = pages.schema[key].dataType
    page = lambda c: F.regexp_replace(c, "^urn:page:", "").cast(kind)
    return read_archives(files, folder).select(
        page("record_id").alias(key), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri",
    )
