"""Identify the language of documents with Bloom filters that hold language bit masks.

One filter table serves all languages: each slot holds a bit for every language, so a
few gathers and a bitwise AND return the set of all languages that contain an n-gram.
The n-grams of a text are counted by language; each count is corrected for the false
positives that the fill of the table leads to, and the highest count decides.

The model is fitted on a bounded sample of labelled documents (``sample_per_language``);
it keeps the n-grams that a minimum share of a language's sample documents contain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.llm.buffers import Piece, mix, pieces
from gridlake.llm.frames import free_name

NGRAM_BYTES = 4
SLOTS = 1 << 21
UNKNOWN = "und"

# Letters and all bytes beyond ASCII count; A-Z as a-z, anything else as a space.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


class LanguageFilters(NamedTuple):
    """``masks[slot]`` has a bit for each language; ``wrong[l]`` is the false positive rate."""

    languages: list[str]
    masks: np.ndarray
    wrong: np.ndarray


def _ngrams(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every n-gram that isn't blank and lies within one text."""
    text = _FOLD[piece.data].astype(np.uint32)
    n = len(text) - NGRAM_BYTES + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    value = text[:n].copy()
    for k in range(1, NGRAM_BYTES):
        value = value << np.uint32(8) | text[k:n + k]
    sizes = np.diff(piece.bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    inside = (row[:n] == row[NGRAM_BYTES - 1:]) & ((text[:n] != 32) | (text[1:n + 1] != 32))
    return row[:n][inside], value[inside].astype(np.uint64)


def _slots(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = mix(ngrams + np.uint64(1))
    return (h & np.uint64(SLOTS - 1)).astype(np.int64), (h >> np.uint64(40) & np.uint64(SLOTS - 1)).astype(np.int64)


def _document_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        row, ngram = _ngrams(piece)
        pair = np.unique(row.astype(np.uint64) << np.uint64(32) | ngram)
        languages = piece.rows.column(1).take(pa.array((pair >> np.uint64(32)).astype(np.int64)))
        yield pa.RecordBatch.from_arrays([languages, pa.array((pair & np.uint64(0xFFFFFFFF)).astype(np.int64))], ["lang", "ngram"])


def fit(labelled: DataFrame, key: str = "doc_id", sample_per_language: int = 400, least_share: float = 0.02) -> LanguageFilters:
    """Learn the filters from at most ``sample_per_language`` whole documents of each language.

    ``labelled`` has the columns ``key``, text and lang. The sample is that with the
    least hashes of the key, so a new run over the same rows finds the same model. Only
    n-grams in ``least_share`` of a language's sample documents reach the driver, so
    their number is bounded by the n-grams of a document, not by the corpus.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    sizes = labelled.groupBy("lang").count()
    # A first cut by hash leaves about twice the sample, so no task ranks all of a language.
    likely = F.pmod(F.xxhash64(key), F.lit(1 << 30)) <= F.lit(2.0 * sample_per_language * (1 << 30)) / F.col("count")
    order = Window.partitionBy("lang").orderBy(F.xxhash64(key), key)
    chosen = labelled.select(key, "lang").join(F.broadcast(sizes), "lang").where(likely)
    chosen = chosen.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= sample_per_language).select(key, "lang")
    # The sample's keys are broadcast: their number is bounded by that of the languages.
    sample = labelled.select(key, "text").join(F.broadcast(chosen), key).select("text", "lang")
    found = sample.mapInArrow(_document_ngrams, "lang string, ngram long").groupBy("lang", "ngram").count()
    languages = sorted(row["lang"] for row in sizes.collect())
    rows = found.join(chosen.groupBy("lang").agg(F.count("*").alias("size")), "lang").where(F.col("count") >= F.greatest(F.lit(1), least_share * F.col("size")))
    table = rows.select("lang", "ngram").toPandas()
    masks = np.zeros((SLOTS, max(1, -(-len(languages) // 8))), np.uint8)
    for k, language in enumerate(languages):
        ngrams = table.loc[table["lang"] == language, "ngram"].to_numpy(np.uint64)
        for slot in _slots(ngrams):
            masks[slot, k >> 3] |= np.uint8(1 << (k & 7))
    wrong = np.array([np.mean(masks[:, k >> 3] >> (k & 7) & 1) ** 2 for k in range(len(languages))])
    return LanguageFilters(languages, masks, wrong)


def _scores(piece: Piece, model: LanguageFilters) -> tuple[np.ndarray, np.ndarray]:
    """The number of n-grams of each row, and of those the corrected number by language."""
    rows = piece.rows.num_rows
    row, ngram = _ngrams(piece)
    a, b = _slots(ngram)
    total = np.bincount(row, minlength=rows).astype(float)
    counts = np.empty((rows, len(model.languages)))
    bits = np.arange(256)[:, None] >> np.arange(8) & 1
    for k in range(model.masks.shape[1]):
        both = model.masks[a, k] & model.masks[b, k]
        by_mask = np.bincount(row * 256 + both, minlength=rows * 256).reshape(rows, 256)
        counts[:, 8 * k:8 * k + 8] = (by_mask @ bits)[:, :counts.shape[1] - 8 * k]
    return total, np.maximum(0, counts - total[:, None] * model.wrong) / (1 - model.wrong)


def with_language(docs: DataFrame, model: LanguageFilters, language: str = "lang_pred", score: str = "score", text: str = "text") -> DataFrame:
    """``docs`` with the predicted language and the share of its n-grams that the language has.

    A text that is null or has no letter gets the language ``und`` and the score 0. Equal
    counts go to the language that comes first by name. Texts in none of the learned
    languages have scores near 0.
    """
    if not model.languages:
        return docs.withColumns({language: F.lit(UNKNOWN), score: F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    guess = free_name(docs, "guess")
    shape = T.StructType([*docs.schema, T.StructField(guess, T.StringType()), T.StructField(score, T.DoubleType())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array(shared.value.languages)
        for piece in pieces(batches, text):
            total, counts = _scores(piece, shared.value)
            best = counts.argmax(axis=1)
            share = counts[np.arange(len(best)), best] / np.maximum(1, total)
            more = [languages.take(pa.array(best)), pa.array(np.clip(share, 0, 1))]
            yield pa.RecordBatch.from_arrays([*piece.rows.columns, *more], shape.names)

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.mapInArrow(predict, shape)
    return found.withColumns({
        language: F.when(letters, F.col(guess)).otherwise(UNKNOWN), score: F.when(letters, F.col(score)).otherwise(0.0),
    }).drop(guess)
