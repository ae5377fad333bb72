"""Remove passages that repeat anywhere in a corpus, found by content-defined chunks of words.

A hash over neighbouring words has its local minima at the same places of a passage
wherever that stands, and these begin the chunks; so do lines, if they and the lines
before them are long enough. Two copies of a passage so share all chunks but those at its
edges. Chunks that occur more than once stay only where they occur first, by key and
place. From the outer chunks of a repeated run the copy is compared with its first
occurrence word by word, so that the run goes as a whole.

Copies are told by a digest of their bytes, so one with other white space counts as a
passage of its own and changes nothing for the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.buffers import Piece, fold_table, mix, pieces, words
from gridlake.llm.frames import free_name, spread_join, written

#: The fewest words of a repeated passage.
LEAST_WORDS = 6
#: The two halves of a chunk's digest.
DIGEST = ["digest", "digest_end"]
_FOLD = fold_table(bytes([*range(9, 14), 32]), lower=False)
_LINE_END = 10


def _beginnings(hashes: np.ndarray, new_row: np.ndarray, new_line: np.ndarray, least: int) -> np.ndarray:
    """The words that begin a chunk. Chunks have ``least`` words or more, unless the row has fewer.

    Whether a word begins one depends on fewer than ``2 * least + 1`` words on either side.
    """
    n = len(hashes)
    line = np.flatnonzero(new_line)
    long = np.diff(np.append(line, n)) >= least
    part = np.flatnonzero(new_row)
    part = np.union1d(part, line[1:][long[1:] & long[:-1]])
    size = np.diff(np.append(part, n))
    before = np.arange(n) - np.repeat(part, size)
    begins = (before >= least) & (np.repeat(size, size) - before >= least)
    pair = hashes.copy()
    pair[1:] = mix(hashes[1:] + hashes[:-1] * np.uint64(0x9E3779B97F4A7C15))
    for far in range(1, least):
        begins[far:] &= pair[far:] < pair[:-far]
        begins[:-far] &= pair[:-far] <= pair[far:]
    begins[part] = True
    return np.flatnonzero(begins)


def _chunks(piece: Piece, least_words: int) -> tuple[np.ndarray, ...]:
    """Row, first byte in the row, size in bytes, bytes of context before and after, and digest of each chunk.

    The context is the neighbouring chunk and as many words more as its edges depend on:
    a copy that agrees with all of it has the neighbouring chunk too.
    """
    found = words(piece, _FOLD)
    n = len(found.hash)
    if not n:
        return (np.empty(0, np.int64),) * 5 + (np.empty((0, 2), np.int64),)
    breaks = np.concatenate([[0], np.cumsum(piece.data == _LINE_END, dtype=np.int32)])
    new_row = np.zeros(n, bool)
    new_row[found.first[:-1][found.first[:-1] < n]] = True
    new_line = new_row.copy()
    new_line[1:] |= breaks[found.start[1:]] > breaks[found.end[:-1]]
    first = _beginnings(found.hash, new_row, new_line, least_words)
    last = np.append(first[1:], n) - 1
    row = np.searchsorted(found.first, first, "right") - 1
    more = 2 * least_words + 1
    from_word = np.maximum(np.append(0, first[:-1]) - more, found.first[row])
    to_word = np.minimum(np.append(last[1:], n - 1) + more, found.first[row + 1] - 1)
    start, end = found.start[first], found.end[last]
    before, after = start - found.start[from_word], found.end[to_word] - end
    keep = last - first + 1 >= least_words
    row, start, end = row[keep], start[keep], end[keep]
    return row, start - piece.bounds[row], end - start, before[keep], after[keep], _digests(piece.data, start, end)


def _digests(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """128 bits for each range of bytes, as two numbers; unequal ranges don't share them."""
    view = memoryview(np.ascontiguousarray(data))
    found = b"".join([blake2b(view[a:b], digest_size=16).digest() for a, b in zip(start.tolist(), end.tolist(), strict=True)])
    return np.frombuffer(found, np.int64).reshape(-1, 2)


def chunks(docs: DataFrame, key: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """The chunks of ``docs`` (key, text) that can repeat: key, at, size and context in bytes, digest."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            row, *places, digests = _chunks(piece, least_words)
            arrays = [piece.rows.column(0).take(pa.array(row)), *(pa.array(p, pa.int32()) for p in places), *(pa.array(half) for half in digests.T)]
            yield pa.RecordBatch.from_arrays(arrays, [key, "at", "size", "before", "after", *DIGEST])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(cut, f"`{key}` {kind}, at int, size int, before int, after int, {DIGEST[0]} long, {DIGEST[1]} long")


def _cut(text: Column, spans: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(bytes, span)`` for each span, with the text turned into bytes once."""
    return F.flatten(F.transform(F.array(text.cast("binary")), lambda t: F.transform(spans, lambda s: use(t, s))))


def repeated_spans(docs: DataFrame, key: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """For each document with repeated chunks those to remove: key, spans (at, size, before, after).

    ``before`` and ``after`` are the bytes around the first occurrence of a chunk, given
    where the neighbouring text of the copy isn't removed anyway.
    """
    found = chunks(docs, key, least_words)
    again = found.groupBy(*DIGEST).count().where("count > 1").select(*DIGEST)
    copies = written(spread_join(found, again, DIGEST, F.col(key), parts=8), "repeated-chunks")
    firsts = copies.groupBy(*DIGEST).agg(F.min(F.struct(F.col(key).alias("key"), "at", "before", "after")).alias("first"))
    removed = spread_join(copies.drop("before", "after"), firsts, DIGEST, F.col(key), parts=8)
    removed = removed.where(F.struct(key, "at") != F.struct("first.key", "first.at"))
    along, end = Window.partitionBy(key).orderBy("at"), F.col("at") + F.col("size")
    left = F.col("at") > F.coalesce(F.lag(end).over(along) + 1, F.lit(0))
    right = F.coalesce(F.lead("at").over(along) > end + 1, F.lit(True))
    removed = written(removed.withColumns({"left": left, "right": right}), "repeated-spans")

    outer = removed.where("left or right")
    asked = outer.groupBy(*DIGEST).agg(F.min(F.struct("first", "size")).alias("s"), F.max("left").alias("left"), F.max("right").alias("right"))
    asked = asked.select(F.col("s.first.key").alias(key), F.struct("s.first.*", "s.size", "left", "right", *DIGEST).alias("s"))
    texts = docs.select(key, "text").join(asked.groupBy(key).agg(F.collect_list("s").alias("spans")), key)
    around = lambda t, s: F.struct(
        *[s[d].alias(d) for d in DIGEST],
        F.when(s["left"], F.substr(t, s["at"] - s["before"] + 1, s["before"])).alias("before"),
        F.when(s["right"], F.substr(t, s["at"] + s["size"] + 1, s["after"])).alias("after"),
    )
    texts = texts.select(F.explode(_cut(F.col("text"), F.col("spans"), around)).alias("c")).select("c.*")
    outer = spread_join(outer, texts, DIGEST, F.col(key), "left", parts=8)
    spans = outer.select(key, "at", "size", "before", "after").unionByName(removed.where("not (left or right)").select(key, "at", "size"), allowMissingColumns=True)
    return spans.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("at", "size", "before", "after"))).alias("spans"))


def _shared(a: bytes, b: bytes) -> int:
    """The size of the whole words, with white space before them, that both begin with."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    same = a[:low]
    if same[-1:].strip() and (a[low:low + 1].strip() or b[low:low + 1].strip()):
        same = b"".join(same.rsplit(None, 1)[:-1])
    return len(same.rstrip())


def whole_runs(text: bytes, spans: list[dict]) -> list[dict]:
    """``spans`` in text order as runs (at, size), each extended as far as its first occurrence agrees."""
    runs: list[list[int]] = []
    for span in spans:
        start, end = span["at"], span["at"] + span["size"]
        before, after = span["before"] or b"", span["after"] or b""
        start -= _shared(text[max(0, start - len(before) - 1):start][::-1], before[::-1])
        end += _shared(text[end:end + len(after) + 1], after)
        while runs and (start <= runs[-1][1] or not text[runs[-1][1]:start].strip()):
            last = runs.pop()
            start, end = min(start, last[0]), max(end, last[1])
        runs.append([start, end])
    return [{"at": a, "size": b - a} for a, b in runs]


def _runs(text: Column, spans: Column) -> Column:
    kind = pa.list_(pa.struct([("at", pa.int32()), ("size", pa.int32())]))

    def of(texts: pa.Array, found: pa.Array) -> pa.Array:
        both = zip(texts, found, strict=True)
        return pa.array([s.as_py() and whole_runs(t.as_py(), s.as_py()) for t, s in both], kind)

    return F.arrow_udf(of, "array<struct<at:int,size:int>>")(F.when(spans.isNotNull(), text.cast("binary")), spans)


def without_repeats(docs: DataFrame, key: str = "doc_id", removed_bytes: str | None = None, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with each repeated passage left only where it occurs first.

    White space between a removed passage and the text around it stays. Null and short texts
    stay as they are, and so do documents whose key is null. ``removed_bytes`` names a
    column for the number of bytes taken from each document.
    """
    spans, bytes_ = free_name(docs, "spans"), removed_bytes or free_name(docs, "removed_bytes")
    found = repeated_spans(docs.select(key, "text"), key, least_words).withColumnRenamed("spans", spans)
    held = docs.where(F.col(key).isNotNull()).join(found, key, "left")
    held = held.withColumn(spans, _runs(F.col("text"), F.col(spans)))
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["at"] + s["size"]))
    starts = F.concat(F.transform(spans, lambda s: s["at"]), F.array(F.octet_length("text")))
    kept = _cut(F.col("text"), F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda t, x: F.substr(t, x["a"] + 1, x["b"] - x["a"]).cast("string"))
    size = F.aggregate(spans, F.lit(0).cast("long"), lambda s, x: s + x["size"])
    held = held.withColumns({"text": F.when(F.col(spans).isNull(), F.col("text")).otherwise(F.array_join(kept, "")), bytes_: F.coalesce(size, F.lit(0).cast("long"))})
    columns = [*docs.columns, *[removed_bytes] * bool(removed_bytes)]
    return held.select(*columns).unionByName(docs.where(F.col(key).isNull()).withColumn(bytes_, F.lit(0).cast("long")).select(*columns))
