"""Texts of an Arrow batch as one flat byte buffer, cut into words and hashed with numpy.

The operators that scan whole texts in Python tasks share these helpers. A batch is cut
into pieces of bounded size, so a task needs the same memory for any number of rows;
only a single text longer than the bound makes a larger piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
#: Sums modulo a power of two tell all shorter words apart well; patterns in longer ones can defeat them.
LONG_WORD = 256

# An odd factor of the polynomial hash; 3 modulo 4, so swapped letters change high bits.
_BASE = 0x9E3779B97F4A7C17


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of the hash factor and of its inverse, grown to the longest buffer seen."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + (n >> 3), 1 << 16) + 1
            for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


class Piece(NamedTuple):
    """Rows of a batch and their texts: ``data[bounds[i]:bounds[i + 1]]`` is the text of row i."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


def pieces(batches: Iterable[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        wide = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
        _, offsets, values = column.buffers()
        ends = np.frombuffer(offsets, wide)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
        i = 0
        while i < len(column):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + limit, "right")) - 1)
            yield Piece(batch.slice(i, j - i), data[ends[i]:ends[j]], ends[i:j + 1] - ends[i])
            i = j


class Words(NamedTuple):
    """Words of a piece; those of row i are ``first[i]`` up to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def fold_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """A table from byte to folded byte: 0 for separators, A-Z lower-cased if asked for."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


def words(piece: Piece, fold: np.ndarray) -> Words:
    """The maximal runs of bytes that ``fold`` doesn't map to 0, never across two rows."""
    folded = fold[piece.data]
    n = len(folded)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = folded != 0
    edge = np.zeros(n + 1, bool)
    edge[piece.bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    up, down = _Powers.of(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[folded] * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    distinguish_long_words(hashes, folded, start, end)
    return Words(start, end, hashes, np.searchsorted(start, piece.bounds))


def distinguish_long_words(hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
    """Replace the hashes of long words by digests of their bytes."""
    for i in np.flatnonzero(end - start > LONG_WORD):
        hashes[i] = int.from_bytes(blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest(), "little")
