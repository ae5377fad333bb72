"""Groups of nearly equal documents by SetSketch registers, banded, estimated and verified.

A document is the set of its word shingles. A register of its sketch is the least of as
many exponential variates as there are shingles, rounded down on a logarithmic scale, so
sketches of parts merge to that of the whole and equal registers tell of similar sets.
Documents that agree in all registers of a band meet in a bucket. In each bucket one
document, the pivot, is compared with the others: first by the likelihood of their
registers, which gives an estimate of the similarity, then on the full sets.

Documents with equal sets are one class from the start, however many there are. The pivot
is the document that meets most others in its buckets: in a group of edited copies that is
the text they were made from. Buckets that still hold several components after this are
searched exactly: similar sets share one of their rarest shingles, so only documents of
different components that do are compared. No group of copies is expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.buffers import PIECE_BYTES, Piece, fold_table, mix, pieces, words
from gridlake.llm.frames import likely_rows, spread_join, written_large

BANDS, BAND_SIZE = 20, 4
REGISTERS = BANDS * BAND_SIZE
BASE = 1.02
#: Estimates may fall short of the limit by this much, over five standard errors, before the full sets decide.
MARGIN = 0.25
_FOLD = fold_table(bytes([*range(9, 14), 32]))
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(piece: Piece, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each row's shingles of ``size`` words."""
    found = words(piece, _FOLD)
    shingles = found.hash.copy()
    for k in range(1, size):
        shingles[:-k] = mix(shingles[:-k] * np.uint64(0x9E3779B97F4A7C15) + found.hash[k:]) if k < len(shingles) else 0
    out = []
    for a, b in zip(found.first[:-1], found.first[1:]):
        if 0 < b - a < size:
            out.append(mix(np.array([int.from_bytes(blake2b(found.hash[a:b].tobytes(), digest_size=8).digest(), "little")], np.uint64)))
        else:
            out.append(np.unique(shingles[a:max(a, b - size + 1)]))
    return out


def _registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set, which mustn't be empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.empty((len(sets), REGISTERS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        least[:, k] = np.minimum.reduceat((values ^ (factor >> np.uint64(7))) * factor, starts)
    variate = -np.log1p(-(least.astype(float) + 0.5) / 2.0**64)
    return np.clip(np.floor(1 - np.log(variate) / np.log(BASE)) + 1000, 0, 32767).astype("<i2")


def sketches(docs: DataFrame, key: str = "doc_id", shingle: int = 2) -> DataFrame:
    """One row per document: key, n_shingles, same (a digest of the set), registers.

    Texts without words, null ones included, have 0 shingles and null in the others.
    """
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            sets = shingle_sets(piece, shingle)
            full = [s for s in sets if len(s)]
            found = iter(_registers(full) if full else [])
            yield pa.RecordBatch.from_arrays([
                piece.rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([next(found).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], [key, "n_shingles", "same", "registers"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(sketch, f"`{key}` {kind}, n_shingles long, same binary, registers binary")


def packed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) with compressed texts. Shuffles move about half of what plain texts take."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for piece in pieces(batches, "text"):
            texts = [packer.compress(piece.data[a:b].tobytes()) for a, b in zip(piece.bounds[:-1], piece.bounds[1:])]
            yield pa.RecordBatch.from_arrays([piece.rows.column(0), pa.array(texts, pa.binary())], ["id", "text"])

    return docs.mapInArrow(pack, f"id {docs.schema['id'].dataType.simpleString()}, text binary")


def unpacked(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[Piece]:
    """Pieces of bounded size of batches whose ``column`` holds compressed texts."""
    unpacker = zstandard.ZstdDecompressor()
    for batch in batches:
        first, texts, size = 0, [], 0
        for i, packed in enumerate(batch.column(column)):
            texts.append(unpacker.decompress(packed.as_py()))
            size += len(texts[-1])
            if size >= PIECE_BYTES or i + 1 == batch.num_rows:
                yield Piece(batch.slice(first, len(texts)), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
                first, texts, size = i + 1, [], 0


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely similarity of each pair of sets, given their registers and sizes."""
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - more - less
    u = n_a / (n_a + n_b)
    grid = np.linspace(0, 1, 51)[:, None] * np.minimum(u / (1 - u), (1 - u) / u)
    chance = lambda x: np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)
    up, down = chance(np.maximum(0, u - (1 - u) * grid)), chance(np.maximum(0, (1 - u) - u * grid))
    fit = more * np.log(up) + less * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-12, 1))
    return grid[fit.argmax(axis=0), np.arange(len(u))]


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough.

    The compressed texts (id, text) are shuffled and cut into shingles where they meet,
    as the hashes of their shingles take more room.
    """
    kind = pairs.schema["a"].dataType.simpleString()

    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<i2").reshape(-1, REGISTERS) for c in (2, 3))
                found = estimated_similarity(a, b, *(batch.column(c).to_numpy().astype(float) for c in (4, 5)))
                yield batch.select(["a", "b"]).filter(pa.array(found >= percent / 100 - MARGIN))

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in unpacked(batches, "ta"):
            others = (s for other in unpacked([piece.rows], "tb") for s in shingle_sets(other, shingle))
            keep = []
            for a, b in zip(shingle_sets(piece, shingle), others):
                at = np.searchsorted(a, b)
                both = int(np.count_nonzero(a[np.minimum(at, len(a) - 1)] == b))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield piece.rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: classes.select(F.col("id").alias(c), F.col("registers").alias(f"r{c}"), F.col("n_shingles").alias(f"n{c}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    near = near.select("a", "b", "ra", "rb", "na", "nb").mapInArrow(likely, f"a {kind}, b {kind}")
    full = near.join(texts.toDF("a", "ta"), "a").join(texts.toDF("b", "tb"), "b").select("a", "b", "ta", "tb")
    return full.mapInArrow(similar, f"a {kind}, b {kind}")


def components(edges: DataFrame) -> DataFrame:
    """The least id that each id of ``edges`` (a, b) is connected with: id, component.

    In each round every id takes the least component among its neighbours and then that
    of the component's own id, so chains shorten by half.
    """
    edges = written_large(edges.union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    labels = written_large(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).select("id", F.least("id", "component").alias("component")), "labels")
    while True:
        near = edges.join(labels.toDF("b", "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("least"))
        near = labels.join(near, "id").select("id", F.least("component", "least").alias("next"), F.col("component").alias("before"))
        jump = near.join(labels.toDF("next", "beyond"), "next", "left").select("id", F.least("next", "beyond").alias("component"), "before")
        found = written_large(jump, "labels")
        labels = found.select("id", "component")
        if found.where("component != before").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle: int = 2, percent: int = 80) -> DataFrame:
    """One row per document: key, n_shingles, component_id, kept.

    Two documents are linked if their sets of ``shingle``-word shingles (letters A-Z in lower case)
    have a Jaccard similarity of ``percent`` or more; shorter texts are one shingle, texts
    without words are linked with nothing. ``component_id`` is the least key that links lead
    to; ``kept`` marks the document with that key. Keys are unique and not null.
    """
    found = written_large(sketches(docs, key, shingle).withColumnRenamed(key, "id"), "sketches")
    same = found.where("same is not null").groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    member = spread_join(found.select("id", "n_shingles", "same"), same.where("copies > 1").drop("copies"), ["same"], F.col("id"), "left")
    member = written_large(member.select("id", "n_shingles", F.coalesce("first", "id").alias("class")), "classes")
    classes = found.join(member.where("class = id and n_shingles > 0").select("id"), "id", "left_semi").select("id", "registers", "n_shingles")
    classes = written_large(classes, "class-sketches")

    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substr("registers", k * (2 * BAND_SIZE) + 1, F.lit(2 * BAND_SIZE))))
    banded = classes.select("id", F.explode(band).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = written_large(spread_join(banded, shared, ["band"], F.col("id"), parts=8).select("band", "id", "n"), "shared-bands")
    # The text that copies were made from meets more documents in its buckets than any copy does.
    central = shared.groupBy("id").agg(F.sum("n").alias("met"))
    open_rows = written_large(shared.join(central, "id").select("band", "id", F.col("id").alias("component"), "met"), "buckets")
    met = written_large(open_rows.select("id").distinct(), "met")
    texts = likely_rows(docs.select(F.col(key).alias("id"), "text"), met, "id")
    texts = written_large(packed_texts(texts).join(met, "id"), "texts")
    pivots = open_rows.groupBy("band").agg(F.min(F.struct((-F.col("met")).alias("order"), F.col("id").alias("a"))).alias("pivot"))
    pairs = spread_join(open_rows, pivots.select("band", "pivot.a"), ["band"], F.col("id"), parts=8).where("id != a").select("a", F.col("id").alias("b"))
    merged = [components(_links(_ordered(pairs), classes, texts, shingle, percent))]
    open_rows = _relabelled(open_rows.select("band", "id", "component"), merged[0], "component")
    parts = open_rows.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    unsettled = spread_join(open_rows, parts.select("band"), ["band"], F.col("id")).select("id", "component").distinct()
    unsettled = written_large(unsettled.join(texts, "id"), "unsettled")
    links = _links(_ordered(_sharing_rare_shingles(unsettled, shingle, percent)), classes, texts, shingle, percent)
    part = unsettled.select("id", "component")
    links = links.join(part.toDF("a", "ca"), "a").join(part.toDF("b", "cb"), "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
    merged.append(components(links))
    out = member.withColumn("component", F.col("class"))
    for labels in merged:
        out = _relabelled(out, labels, "component")
    return out.select(F.col("id").alias(key), "n_shingles", F.col("component").alias("component_id"), (F.col("component") == F.col("id")).alias("kept"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _sharing_rare_shingles(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ``rows`` (id, component, text) of different components that may be similar.

    With all shingles ordered from rare to common, two sets of the asked similarity have
    one in common among the first ``100 - percent`` hundredths (and one more) of each, and
    enough shingles from there on to reach the similarity.
    """
    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in unpacked(batches, "text"):
            sets = shingle_sets(piece, shingle)
            at = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
            yield pa.RecordBatch.from_arrays([piece.rows.column(0).take(at), pa.array(np.concatenate(sets).view(np.int64))], ["id", "shingle"])

    held = rows.select("id", "text").mapInArrow(shingles, f"id {rows.schema['id'].dataType.simpleString()}, shingle long")
    common = held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ranked = spread_join(held, common, ["shingle"], F.col("id"), "left", parts=4).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle"))).alias("ranked"))
    first = F.size("ranked") - F.ceil(F.size("ranked") * F.lit(percent) / 100).cast("int") + 1
    rare = ranked.select("id", F.size("ranked").alias("size"), F.posexplode(F.slice("ranked", F.lit(1), first)).alias("at", "s"))
    rare = rare.where("s.n > 1").select("id", (F.col("size") - F.col("at")).alias("rest"), "size", "s.shingle")
    rare = written_large(rare.join(rows.select("id", "component"), "id"), "rare-shingles")
    # The smaller set of a pair needs a larger share of its shingles in common.
    enough = lambda rest, size: rest * (100 + percent) >= 2 * percent * size
    small = rare.where(enough(F.col("rest"), F.col("size"))).select(*[F.col(c).alias(f"b_{c}") for c in rare.columns])
    larger = (F.col("size") > F.col("b_size")) | (F.col("size") == F.col("b_size")) & (F.col("id") > F.col("b_id"))
    reach = F.least("rest", "b_rest") * (100 + percent) >= percent * (F.col("size") + F.col("b_size"))
    met = (F.col("shingle") == F.col("b_shingle")) & (F.col("component") != F.col("b_component")) & larger & reach
    return rare.join(small, met).select(F.col("id").alias("a"), F.col("b_id").alias("b"))


def _relabelled(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``column`` replaced by the component that ``labels`` gives for it."""
    found = spread_join(rows, labels.toDF(column, "now"), [column], F.col("id"), "left")
    return found.withColumn(column, F.coalesce("now", column)).drop("now").select(*rows.columns)
