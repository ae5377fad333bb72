"""Groups of documents whose word n-grams overlap, by blocks of the document by n-gram matrix.

Row i of the matrix tells which n-grams document i has; the product of the matrix with its
transpose counts the n-grams that two documents share. Only products that can reach the asked
similarity are computed:

* Rows are cut into more blocks of columns than similar sets can have differences. Similar
  documents then agree in one whole block at least, so only those that do are multiplied.
* Overlaps are added up column block by column block, and a pair is dropped as soon as the
  rest of the smaller row can't make it similar.

No group of copies is expanded into all pairs. Equal rows count once. In each group of rows
with an equal block, one row, the pivot, is multiplied with the others. Where rows of several
components remain, n-grams that no other of them has are set aside: among rows with equal
remaining n-grams similarity depends on their sizes alone, so the smallest stands for all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from math import floor, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.buffers import mix, pieces
from gridlake.llm.frames import likely_rows, spread_join, written_large
from gridlake.llm.near_duplicates import components, packed_texts, shingle_sets, unpacked

#: Column blocks of a product; a power of two.
PRODUCT_BLOCKS = 8


class SizeBands:
    """Ranges of set sizes, each as wide as similar sets may differ, with the blocks their rows are cut into."""

    def __init__(self, percent: int):
        self.first, self.differences, self.blocks = [1], [], []
        while self.first[-1] < 1 << 40:
            # From the next band on, no set is similar to one below this band.
            self.first.append(max(self.first[-1] + 1, 100 * (self.first[-1] - 1) // percent + 1))
            most = 2 * (self.first[-1] - 1) * (100 - percent) // (100 + percent)
            # Some blocks are empty by chance; with these more, hardly any row lacks filled ones.
            spare = floor(0.02 * most + 6 * sqrt(0.02 * most)) + 2
            self.differences.append(most)
            self.blocks.append(most + 1 + spare if most else 0)

    def of(self, size: int) -> tuple[int, int]:
        """The bands in which a set of this size meets smaller and larger ones."""
        band = int(np.searchsorted(self.first, size, "right")) - 1
        return band, band + 1


def row_blocks(row: np.ndarray, bands: SizeBands) -> np.ndarray:
    """A hash for each column block of ``row``, sorted n-gram hashes, in both of its size bands.

    Two rows that are similar enough, but not equal, have one hash in common at least.
    """
    out, mixed = [], mix(row ^ np.uint64(0x632BE59BD9B4E019))
    for band in bands.of(len(row)) if len(row) else ():
        count = bands.blocks[band]
        if count:
            block = ((row >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            start = np.flatnonzero(np.diff(block, prepend=np.uint64(count)))
            sums = np.zeros(count, np.uint64)
            sums[block[start].astype(np.int64)] = np.add.reduceat(mixed, start)
            found = mix(sums + mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 40)))
            # With so many empty blocks, the equal block may be an empty one.
            out.append(found if len(start) <= bands.differences[band] else found[block[start].astype(np.int64)])
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def overlaps(left: list[np.ndarray], right: list[np.ndarray], mate: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams each row of ``right`` shares with row ``mate`` of ``left``; 0 if they aren't similar enough."""
    def flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        values, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        block = (values >> np.uint64(65 - PRODUCT_BLOCKS.bit_length())).astype(np.int64)
        sizes = np.bincount(row * PRODUCT_BLOCKS + block, minlength=len(rows) * PRODUCT_BLOCKS).reshape(-1, PRODUCT_BLOCKS)
        return values, row, block, sizes[:, ::-1].cumsum(axis=1)[:, ::-1]

    (a, row_a, block_a, rest_a), (b, row_b, block_b, rest_b) = flat(left), flat(right)
    salt = mix(np.arange(len(left), dtype=np.uint64))
    need = -(-percent * (rest_a[mate, 0] + rest_b[:, 0]) // (100 + percent))
    shared, alive = np.zeros(len(right), np.int64), np.ones(len(right), bool)
    for k in range(PRODUCT_BLOCKS):
        alive &= shared + np.minimum(rest_a[mate, k], rest_b[:, k]) >= need
        mine = np.flatnonzero((block_b == k) & alive[row_b])
        columns = block_a == k
        table = np.sort(a[columns] ^ salt[row_a[columns]])
        if len(mine) and len(table):
            sought = b[mine] ^ salt[mate[row_b[mine]]]
            equal = table[np.minimum(np.searchsorted(table, sought), len(table) - 1)] == sought
            shared += np.bincount(row_b[mine[equal]], minlength=len(right))
    return np.where(alive & (shared >= need), shared, 0)


def _products(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The similar ones of ``pairs`` (a, size_a, b, size_b), with the number of n-grams they share: ..., both."""
    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in unpacked(batches, "text_b"):
            codes = piece.rows.column("a").dictionary_encode().indices.to_numpy()
            once = piece.rows.take(pa.array(np.unique(codes, return_index=True)[1]))
            left = [row for part in unpacked([once], "text_a") for row in shingle_sets(part, shingle)]
            both = overlaps(left, shingle_sets(piece, shingle), codes, percent)
            found = piece.rows.select(["a", "size_a", "b", "size_b"]).append_column("both", pa.array(both))
            yield found.filter(pa.array(both > 0))

    kind = pairs.schema["a"].dataType.simpleString()
    close = pairs.where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")).distinct()
    full = close.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return full.select("a", "size_a", "b", "size_b", "text_a", "text_b").mapInArrow(multiply, f"a {kind}, size_a long, b {kind}, size_b long, both long")


def overlap_groups(docs: DataFrame, key: str = "doc_id", shingle: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: key, n_shingles, component_id.

    Two documents are linked if their sets of ``shingle``-word n-grams (letters A-Z in lower case)
    have a Jaccard similarity of ``percent`` or more; shorter texts are one n-gram, texts without
    words, null ones included, have none and are linked with nothing. ``component_id`` is the
    least key that links lead to. Keys are unique and not null; other columns are ignored.
    """
    kind, bands = docs.schema[key].dataType.simpleString(), SizeBands(percent)
    docs = docs.select(F.col(key).alias("id"), "text")

    def matrix_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows = shingle_sets(piece, shingle)
            same = [blake2b(r.tobytes(), digest_size=16).digest() if len(r) else None for r in rows]
            blocks = [row_blocks(r, bands).view(np.int64) for r in rows]
            yield pa.RecordBatch.from_arrays([
                piece.rows.column(0), pa.array([len(r) for r in rows], pa.int64()), pa.array(same, pa.binary()), pa.array(blocks, pa.list_(pa.int64()))],
                ["id", "size", "same", "blocks"])

    found = written_large(docs.mapInArrow(matrix_rows, f"id {kind}, size long, same binary, blocks array<long>"), "matrix-rows")
    copies = found.where("same is not null").groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    member = spread_join(found.drop("blocks"), copies, ["same"], F.col("id"), "left").select("id", "size", F.coalesce("first", "id").alias("class"))
    member = written_large(member, "classes")
    distinct = member.where("class = id and size > 0").select("id")

    cut = likely_rows(found, distinct, "id").select("id", "size", F.explode("blocks").alias("block"))
    shared = written_large(cut.groupBy("block").agg(F.count("*").alias("n")).where("n > 1"), "shared-blocks")
    rows = likely_rows(cut, shared, "block").join(distinct, "id", "left_semi")
    rows = written_large(spread_join(rows, shared, ["block"], F.col("id"), parts=8).select("block", "id", "size", "n"), "rows")
    met = written_large(rows.groupBy("id").agg(F.sum("n").alias("met")), "met")
    texts = written_large(packed_texts(likely_rows(docs, met, "id")).join(met.select("id"), "id", "left_semi"), "texts")

    # The text that copies were made from meets more rows than any copy does.
    pivot = F.min(F.struct((-F.col("met")).alias("order"), F.col("id").alias("a"), F.col("size").alias("size_a"))).alias("p")
    pivots = rows.join(met, "id").groupBy("block").agg(pivot).select("block", "p.a", "p.size_a")
    pairs = spread_join(rows, pivots, ["block"], F.col("id"), parts=8).where("id != a").select("a", "size_a", F.col("id").alias("b"), F.col("size").alias("size_b"))
    merged = components(_products(pairs, texts, shingle, percent).select("a", "b"))

    rows = written_large(_labelled(rows.withColumn("component", F.col("id")), merged), "labelled-rows")
    more = components(_links_between(rows, texts, shingle, percent))
    out = _labelled(_labelled(member.withColumn("component", F.col("class")), merged), more)
    return out.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``rows`` with the component that ``labels`` gives for theirs."""
    found = spread_join(rows, labels.toDF("component", "now"), ["component"], F.col("id"), "left")
    return found.withColumn("component", F.coalesce("now", "component")).select(*rows.columns)


def _links_between(rows: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs (a, b) of components that similar documents of ``rows`` (block, id, size, n, component) connect."""
    kind = rows.schema["id"].dataType.simpleString()
    several = rows.groupBy("block").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    apart = spread_join(rows, several.select("block"), ["block"], F.col("id"), parts=8).select("id", "size", "component").distinct()
    apart = written_large(apart, "apart")

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in unpacked(batches, "text"):
            sets = shingle_sets(piece, shingle)
            at = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
            yield pa.RecordBatch.from_arrays([piece.rows.column(0).take(at), pa.array(np.concatenate(sets).view(np.int64))], ["id", "gram"])

    grams = texts.join(apart.select("id"), "id", "left_semi").mapInArrow(explode, f"id {kind}, gram long")
    common = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram").hint("merge")
    core = spread_join(grams, common, ["gram"], F.col("id"), parts=8).groupBy("id").agg(
        F.count("*").alias("core_size"), F.bit_xor(F.xxhash64("gram")).alias("core"), F.bit_xor(F.xxhash64("gram", F.lit(1))).alias("core_too"))
    # What a document shares with others is part of its core.
    core = written_large(apart.join(core, "id").where(100 * F.col("core_size") >= percent * F.col("size")), "cores")
    alike = ["core", "core_too", "core_size"]
    smallest = core.groupBy(*alike).agg(
        F.min(F.struct("size", "id", "component")).alias("s"), F.min("component").alias("low"), F.max("component").alias("high"))
    smallest = written_large(smallest.select(*alike, "s.*", "low", "high"), "smallest")

    links = written_large(_products(_candidates(rows, smallest, texts, shingle, percent), texts, shingle, percent), "links")

    # A document is similar to the smallest one of a core exactly if it isn't larger than this allows.
    allowed = lambda both, size: (100 + percent) * F.col(both) - percent * F.col(size)
    reach = links.select(F.col("a").alias("id"), allowed("both", "size_b").alias("most")).union(links.select("b", allowed("both", "size_a")))
    reach = reach.union(smallest.select("id", allowed("core_size", "size"))).groupBy("id").agg(F.max("most").alias("most"))
    reach = smallest.select(*alike, "id", F.col("component").alias("b")).join(reach, "id").drop("id")
    near = spread_join(core, reach, alike, F.col("id"), parts=8).where(percent * F.col("size") <= F.col("most")).select(F.col("component").alias("a"), "b")
    of = smallest.select("id", "component")
    across = links.join(of.toDF("a", "ca"), "a").join(of.toDF("b", "cb"), "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
    return near.union(across).where("a != b").distinct()


def _candidates(rows: DataFrame, stands: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs (a, size_a, b, size_b) of ``stands`` with a common block that may be similar, though their components differ.

    Each row is compared with one row of its block, the pivot, without the n-grams that only the
    pivot has. Of two similar rows, both are similar to what is left of the pivot, or they
    differ from it in a common n-gram: both have it and the pivot doesn't, or the other way
    round. Edits of a text rarely agree, so few rows share such a difference.
    """
    kind = stands.schema["id"].dataType.simpleString()
    met = rows.select("block", "id", "n").join(stands.select("id"), "id")
    met = met.join(met.groupBy("id").agg(F.sum("n").alias("met")), "id")
    pivot = F.min(F.struct((-F.col("met")).alias("order"), F.col("id").alias("pivot"))).alias("p")
    views = spread_join(met, met.groupBy("block").agg(pivot).select("block", "p.pivot"), ["block"], F.col("id"), parts=8)
    views = written_large(views.where("id != pivot").select("pivot", "id").distinct(), "views")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in unpacked(batches, "text"):
            others = (s for other in unpacked([piece.rows], "text_p") for s in shingle_sets(other, shingle))
            more, less = [], []
            for row, other in zip(shingle_sets(piece, shingle), others):
                more.append(np.setdiff1d(row, other, assume_unique=True).view(np.int64))
                less.append(np.setdiff1d(other, row, assume_unique=True).view(np.int64))
            yield pa.RecordBatch.from_arrays([*piece.rows.select(["pivot", "id"]).columns, *(pa.array(x, pa.list_(pa.int64())) for x in (more, less))], ["pivot", "id", "more", "less"])

    full = views.join(texts, "id").join(texts.toDF("pivot", "text_p"), "pivot").select("pivot", "id", "text", "text_p")
    views = written_large(full.mapInArrow(compare, f"pivot {kind}, id {kind}, more array<long>, less array<long>"), "differences")
    sides = F.explode(F.array(F.struct(F.lit(True).alias("has"), F.col("more").alias("grams")), F.struct(F.lit(False).alias("has"), F.col("less").alias("grams")))).alias("side")
    differences = views.select("pivot", "id", sides).select("pivot", "id", "side.has", F.explode("side.grams").alias("gram"))
    seen = views.groupBy("pivot").agg(F.count("*").alias("views"))
    counts = differences.groupBy("pivot", "has", "gram").agg(F.count("*").alias("n")).where("n > 1 or not has").join(seen, "pivot")
    counts = written_large(counts, "counted-differences")
    own = counts.where("not has and n = views").groupBy("pivot").agg(F.count("*").alias("own"))
    shared = counts.where("n > 1 and (has or n < views)").select("pivot", "has", "gram")

    about = stands.select("id", "size", "core_size", "low", "high")
    both = F.col("size") - F.size("more")
    similar = (100 + percent) * both >= percent * (F.col("size") + both + F.size("less") - F.coalesce("own", F.lit(0)))
    close = views.join(own, "pivot", "left").join(about, "id").where(similar).select("pivot", F.lit(None).cast("boolean").alias("has"), F.lit(0).cast("long").alias("gram"), "id")
    pivots = views.select("pivot", F.lit(None).cast("boolean").alias("has"), F.lit(0).cast("long").alias("gram"), F.col("pivot").alias("id")).distinct()
    keyed = spread_join(differences, shared, ["pivot", "has", "gram"], F.col("id"), parts=8).select("pivot", "has", "gram", "id").union(close).union(pivots)
    keyed = written_large(keyed.select(F.xxhash64("pivot", "has", "gram").alias("key"), "id").join(about, "id"), "keyed")

    # Rows of the component that most rows with a key belong to needn't be compared with each other.
    usual = keyed.where("low = high").groupBy("key", "low").count().groupBy("key").agg(F.max(F.struct("count", "low")).alias("usual"))
    odd = spread_join(keyed, usual.select("key", F.col("usual.low").alias("usual")), ["key"], F.col("id"), "left", parts=8)
    odd = odd.where("usual is null or low != usual or high != usual").select("key", *[F.col(c).alias(f"{c}_b") for c in about.columns])
    apart = (F.least("low", "low_b") != F.greatest("high", "high_b")) & (F.col("id") != F.col("id_b"))
    possible = (100 + percent) * F.least("core_size", "core_size_b") >= percent * (F.col("size") + F.col("size_b"))
    pairs = spread_join(keyed, odd, ["key"], F.col("id"), parts=8).where(apart & possible)
    swap = F.col("id") > F.col("id_b")
    pick = lambda one, other, name: F.when(swap, F.col(one)).otherwise(F.col(other)).alias(name)
    return pairs.select(pick("id_b", "id", "a"), pick("size_b", "size", "size_a"), pick("id", "id_b", "b"), pick("size", "size_b", "size_b"))
