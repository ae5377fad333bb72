"""Find passages of test sets in training documents and remove the documents they spoil.

Every shard of documents gets a suffix array over its words: the word positions in the
order of the text that follows them. Each suffix of the test items is looked up in it by
binary search, which gives all places where its first words occur verbatim; places that
follow each other in both texts are joined to the longest match. Only the words of a
shard that can be part of a match enter the array: those in runs whose neighbouring word
pairs all occur in some test item.

The test items are sent to the tasks in blocks of bounded size, one pass over the
documents for each block, so the test set may have any size. Documents aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.llm.buffers import Piece, fold_table, mix, pieces, words
from gridlake.llm.frames import free_name

WINDOW_WORDS = 13
BLOCK_BYTES = 16 << 20
#: Words are runs of digits, letters and all characters beyond ASCII.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_FOLD = fold_table(_SEPARATORS)
_MATCH = pa.struct([("item_id", pa.string()), ("word", pa.int32()), ("words", pa.int32())])
MATCHES = T.ArrayType(T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("word", T.IntegerType()),
    T.StructField("words", T.IntegerType()),
]))


class TestSuffixes(NamedTuple):
    """The first words of each suffix of the test items, as keys that sort like the words."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    low: np.ndarray
    high: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    ids: pa.Array


def _keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings whose order is that of the rows."""
    rows = np.ascontiguousarray(numbers.astype(">u4"))
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def suffixes(items: pa.RecordBatch, window: int = WINDOW_WORDS) -> TestSuffixes | None:
    """The suffixes of ``items`` (item_id, text) that begin a whole window; None if no item has a word."""
    everything = next(pieces([items], "text", limit=1 << 62), None)
    found = words(everything, _FOLD) if everything else None
    if found is None or not len(found.hash):
        return None
    vocabulary, numbers = np.unique(found.hash, return_inverse=True)
    numbers = (numbers + 1).astype(np.int64)
    sizes = np.diff(found.first)
    item = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(numbers)) - found.first[:-1][item]
    length = np.minimum(sizes, window)[item]
    whole = np.flatnonzero(offset + length <= sizes[item])
    same = item[1:] == item[:-1]
    pairs = np.unique((numbers[:-1] << 32 | numbers[1:])[same])
    padded = np.concatenate([numbers, np.zeros(window, np.int64)])
    low = np.lib.stride_tricks.sliding_window_view(padded, window)[whole].copy()
    beyond = np.arange(window) >= length[whole][:, None]
    high = low.copy()
    low[beyond], high[beyond] = 0, 0xFFFFFFFF
    ids = items.column(items.schema.get_field_index("item_id"))
    return TestSuffixes(vocabulary, pairs, _keys(low), _keys(high), item[whole], offset[whole], length[whole], ids)


def _contains(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(sorted_values, values)
    return at, sorted_values[np.minimum(at, len(sorted_values) - 1)] == values if len(sorted_values) else at < 0


class _Shard:
    """Search in the suffix array of one piece of documents."""

    def __init__(self, tests: TestSuffixes, window: int):
        self.tests, self.window, self.shortest = tests, window, int(tests.length.min())
        # A table of the low hash bits lets most words skip the search in the vocabulary.
        self.maybe = np.zeros(1 << 18, bool)
        self.maybe[(tests.vocabulary & np.uint64(0x3FFFF)).astype(np.int64)] = True

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, item, first word in the row and word count of each longest match, by row and word."""
        tests, none = self.tests, (np.empty(0, np.int64),) * 4
        at = np.flatnonzero(self.maybe[(hashes & np.uint64(0x3FFFF)).astype(np.int64)])
        number, known = _contains(tests.vocabulary, hashes[at])
        at, number = at[known], number[known] + 1
        if not len(at):
            return none
        row = np.searchsorted(first, at, "right") - 1
        joined = (np.diff(at) == 1) & (np.diff(row) == 0) & _contains(tests.pairs, number[:-1] << 32 | number[1:])[1]
        begins = np.flatnonzero(np.concatenate([[True], ~joined]))
        sizes = np.diff(np.append(begins, len(at)))
        long = np.repeat(sizes >= self.shortest, sizes)
        if not long.any():
            return none
        run = np.repeat(np.arange(len(sizes)), sizes)[long]
        run = np.concatenate([[0], np.cumsum(np.diff(run) > 0)])
        at, number, row = at[long], number[long], row[long]
        place = np.arange(len(at)) + run
        text = np.zeros(place[-1] + 1 + self.window, np.int64)
        text[place] = number
        keys = _keys(np.lib.stride_tricks.sliding_window_view(text, self.window)[place])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        low, high = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
        count = high - low
        suffix = np.repeat(np.arange(len(count)), count)
        if not len(suffix):
            return none
        hit = order[np.arange(len(suffix)) - np.repeat(np.cumsum(count) - count, count) + low[suffix]]
        item, word, row = tests.item[suffix], at[hit], row[hit]
        shift = word - tests.offset[suffix]
        by = np.lexsort((word, shift, item, row))
        item, word, row, shift, length = item[by], word[by], row[by], shift[by], tests.length[suffix][by]
        new = np.concatenate([[True], (np.diff(word) != 1) | (np.diff(shift) != 0) | (np.diff(item) != 0) | (np.diff(row) != 0)])
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(word)) - 1
        return row[begins], item[begins], word[begins] - first[row[begins]], word[ends] - word[begins] + length[ends]


def _matched(piece: Piece, shard: _Shard, count: bool) -> list[pa.Array]:
    found = words(piece, _FOLD)
    row, item, word, size = shard.matches(found.hash, found.first)
    lists = np.searchsorted(row, np.arange(piece.rows.num_rows + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays(
        [shard.tests.ids.take(pa.array(item)), pa.array(word, pa.int32()), pa.array(size, pa.int32())],
        fields=list(_MATCH),
    )
    lists = pa.ListArray.from_arrays(pa.array(lists), values)
    return [pa.array(np.diff(found.first), pa.int64()), lists] if count else [lists]


def with_matches(
    docs: DataFrame, tests: DataFrame, matches: str, n_words: str, text: str = "text",
    window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with the columns ``n_words`` and ``matches``.

    ``tests`` has item_id and text. A match is a longest verbatim passage of at least
    ``window`` words (all words of a shorter item) that a document shares with an item:
    item_id, number of its first word in the document, word count. Null and empty texts
    have no words and no matches; items without words match nothing, items without an
    id are found but have a null item_id.
    """
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    out, lists = docs, []
    for k in range(blocks):
        block = tests.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        items = block.select(F.col("item_id").cast("string").alias("item_id"), "text").toArrow().combine_chunks()
        found = suffixes(items.to_batches()[0], window) if items.num_rows else None
        if found is None and k < blocks - 1:
            continue
        first = not lists
        lists.append(free_name(out, f"{matches}_{k}"))
        shape = T.StructType([*out.schema, *[T.StructField(n_words, T.LongType())] * first, T.StructField(lists[-1], MATCHES)])
        out = out.mapInArrow(_search(found, text, window, first, shape.names), shape)
    joined = F.concat(*lists) if len(lists) > 1 else F.col(lists[0])
    return out.withColumn(matches, joined).drop(*[c for c in lists if c != matches])


def _search(tests: TestSuffixes | None, text: str, window: int, count: bool, names: list[str]):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(tests, window) if tests else None
        for piece in pieces(batches, text):
            if shard:
                more = _matched(piece, shard, count)
            else:
                none = pa.array([[]] * piece.rows.num_rows, pa.list_(_MATCH))
                more = [pa.array(np.diff(words(piece, _FOLD).first), pa.int64()), none] if count else [none]
            yield pa.RecordBatch.from_arrays([*piece.rows.columns, *more], names=names)

    return search


def words_hit(matches: Column) -> Column:
    """How many words of a document lie in any of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["word"].alias("a"), (m["word"] + m["words"]).alias("b"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(spans, start, lambda s, x: F.struct(
        F.greatest(s["end"], x["b"]).alias("end"),
        (s["hit"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["end"], x["a"]))).alias("hit"),
    ), lambda s: s["hit"])


def contaminated(n_words: Column, n_hit: Column, least_share: float = 0.05) -> Column:
    """Whether matches cover ``least_share`` of the words or more (and one word at least)."""
    return (n_hit > 0) & (n_hit >= F.lit(least_share).cast("decimal(9,6)") * n_words)


def contamination_report(docs: DataFrame, tests: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: words, words in test passages, the items they stem from, the verdict.

    Further columns give the longest match and all matches with their places. The digest
    is the SHA-256 of the item ids, sorted as text and joined by commas (of the empty
    text if there are none).
    """
    found = with_matches(docs.select(key, "text"), tests, "matches", "n_words").drop("text")
    items = F.array_sort(F.array_compact(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))))
    found = found.withColumns({"n_hit": words_hit(F.col("matches")), "items": items})
    return found.select(
        key, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["words"])), F.lit(0)).alias("longest_match"),
        "matches",
    )


def without_contaminated(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``docs`` without the documents that test passages spoil; all columns stay as they are."""
    n_words, matches = free_name(docs, "n_words"), free_name(docs, "matches")
    found = with_matches(docs, tests, matches, n_words)
    return found.where(~contaminated(F.col(n_words), words_hit(F.col(matches)))).select(*docs.columns)
