"""Sample segmentations of texts into pieces of a SentencePiece vocabulary, and decode them.

A text has many segmentations. Forward filtering sums the weights of all ways to reach
each byte of a word through the lattice of pieces; backward sampling then draws pieces
from the word's end to its beginning in proportion to these sums. The draws depend on the
row's key, the seed and the place in the text alone, so a rerun gives the same pieces
however the rows are partitioned. Bytes without a piece of their own are written as byte
pieces, so decoding gives back every text exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.llm.buffers import _BYTE_VALUES, Piece, _Powers, distinguish_long_words, mix, pieces
from gridlake.llm.frames import free_name

MODEL = "piece_bpe_32k.model"
#: Log weight of a byte piece: below any path through other pieces of a word.
BYTE_WEIGHT = -30.0
#: Bytes of text encoded at once: a lattice takes hundreds of times their memory.
ENCODED_BYTES = 256 << 10
_SPACE, _LINE_END = 32, 10


class Vocabulary(NamedTuple):
    """The pieces' hashes by length in bytes, their weights and their bytes.

    ``begins`` tells by the low bits of a hash whether a piece may begin with (1) or be (2)
    the hashed bytes.
    """

    begins: np.ndarray
    hashes: list[np.ndarray]
    numbers: list[np.ndarray]
    weight: np.ndarray
    first_byte: int
    offsets: np.ndarray
    data: np.ndarray


def _spans(data: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each of ``start`` on."""
    up, down = _Powers.of(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[start + size] - sums[start]) * down[start])


def read_vocabulary(path: str, sharpness: float = 1.0) -> Vocabulary:
    """The pieces of a SentencePiece model whose spaces, if any, all stand in front.

    The weight of a piece falls with its rank to the power ``sharpness``, as frequencies
    of pieces do; the model's scores give the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
             else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    plain = [i for i, t in enumerate(texts) if t and not model.is_byte(i) and b" " not in t.lstrip(b" ") and b"\n" not in t]
    weight = np.zeros(len(texts))
    order = sorted(plain, key=lambda i: -model.get_score(i))
    weight[order] = -sharpness * np.log(np.arange(len(order)) + 2.0)
    longest = max(len(texts[i]) for i in plain)
    begins, hashes, numbers = np.zeros(1 << 20, np.uint8), [], []
    low = lambda h: (h & np.uint64(len(begins) - 1)).astype(np.int64)
    for size in range(1, longest + 1):
        hash_of = lambda ids: _spans(np.frombuffer(b"".join(texts[i][:size] for i in ids), np.uint8), np.arange(len(ids)) * size, size)
        begins[low(hash_of([i for i in plain if len(texts[i]) > size]))] |= 1
        exact = np.array([i for i in plain if len(texts[i]) == size], np.int32)
        found = hash_of(exact) if len(exact) else np.empty(0, np.uint64)
        begins[low(found)] |= 2
        hashes.append(np.sort(found))
        numbers.append(exact[np.argsort(found)])
    first_byte = next(i for i in range(len(texts)) if model.is_byte(i))
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return Vocabulary(begins, hashes, numbers, weight, first_byte, offsets, np.frombuffer(b"".join(texts), np.uint8))


class _Lattice:
    """All pieces in distinct words, by the node where they end, with their chances.

    A node is a place in a word. Nodes are numbered by their distance from the word's
    beginning, words by falling size, so all nodes of one distance stand together.
    """

    def __init__(self, data: np.ndarray, sums: np.ndarray, start: np.ndarray, size: np.ndarray, vocabulary: Vocabulary):
        by_size = np.argsort(-size, kind="stable")
        rank = np.empty_like(by_size)
        rank[by_size] = np.arange(len(size))
        size, start = size.astype(np.int32), start.astype(np.int32)  # half the memory traffic
        distances = np.arange(int(size.max()) + 2, dtype=np.int32)
        counts = len(size) - np.searchsorted(np.sort(size), distances)
        base = (np.cumsum(counts) - counts).astype(np.int32)
        self.depth = np.repeat(distances, counts)
        word = np.arange(len(self.depth), dtype=np.int32) - base[self.depth]
        self.end = base[size] + rank
        room = size[by_size][word] - self.depth
        node = np.flatnonzero(room).astype(np.int32)
        place, room, word = start[by_size][word[node]] + self.depth[node], room[node], word[node]
        down = _Powers.of(len(data))[1][place]
        from_here = sums[place]
        arcs = [(node, base[self.depth[node] + 1] + word, vocabulary.first_byte + data[place].astype(np.int32), np.full(len(node), BYTE_WEIGHT))]
        for k, (hashes, numbers) in enumerate(zip(vocabulary.hashes, vocabulary.numbers), 1):
            span = mix((sums[np.minimum(place + k, len(data))] - from_here) * down)
            low = (span & np.uint64(len(vocabulary.begins) - 1)).astype(np.int64)
            kind = np.where(room >= k, vocabulary.begins[low], 0)
            whole = np.flatnonzero(kind & 2)
            at = np.minimum(np.searchsorted(hashes, span[whole]), max(0, len(hashes) - 1))
            equal = hashes[at] == span[whole] if len(hashes) else np.zeros(0, bool)
            whole, piece = whole[equal], numbers[at[equal]] if len(hashes) else np.empty(0, np.int32)
            arcs.append((node[whole], base[self.depth[node[whole]] + k] + word[whole], piece, vocabulary.weight[piece]))
            alive = np.flatnonzero(kind)
            node, place, room, word, down, from_here = (x[alive] for x in (node, place, room, word, down, from_here))
        # Long pieces come first at each node: they are the likely ones.
        tail, head, piece, weight = map(np.concatenate, zip(*reversed(arcs)))
        by = np.argsort(head, kind="stable")
        self.tail, self.piece, head, weight = tail[by], piece[by], head[by], weight[by]
        self.first = np.searchsorted(head, np.arange(len(self.depth) + 1))
        reach = np.zeros(len(self.depth))
        self.up_to = np.empty(len(head))
        for d in distances[1:-1]:
            nodes = slice(base[d], base[d] + counts[d])
            begins = self.first[nodes]
            a, b = begins[0], self.first[nodes.stop]
            sizes = np.diff(np.append(begins, b))
            value = reach[self.tail[a:b]] + weight[a:b]
            top = np.maximum.reduceat(value, begins - a)
            share = np.exp(value - np.repeat(top, sizes))
            total = np.add.reduceat(share, begins - a)
            reach[nodes] = top + np.log(total)
            share /= np.repeat(total, sizes)
            sums_ = np.cumsum(share)
            self.up_to[a:b] = sums_ - np.repeat(sums_[begins - a] - share[begins - a], sizes)
        self.up_to[self.first[base[1] + 1:] - 1] = 2.0

    def draw(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """For each node one of the pieces that end there."""
        arc = self.first[node]
        open_ = np.flatnonzero(self.up_to[arc] <= chance)
        while len(open_):
            arc[open_] += 1
            open_ = open_[self.up_to[arc[open_]] <= chance[open_]]
        return arc


def _sampled(piece: Piece, keys: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all rows one after another, and where those of each row begin."""
    data, n = piece.data, len(piece.data)
    if not n:
        return np.empty(0, np.int32), np.zeros(len(piece.bounds), np.int64)
    space, line = data == _SPACE, data == _LINE_END
    cut = np.zeros(n + 1, bool)
    cut[piece.bounds] = True
    cut[1:n] |= (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    start = np.flatnonzero(cut[:n])
    size = np.diff(np.append(start, n))
    up, down = _Powers.of(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=sums[1:])
    hashes = mix((sums[start + size] - sums[start]) * down[start])
    distinguish_long_words(hashes, data, start, start + size)
    _, example, word = np.unique(hashes, return_index=True, return_inverse=True)
    lattice = _Lattice(data, sums, start[example], size[example], vocabulary)
    row = np.searchsorted(piece.bounds, start, "right") - 1
    # Places count from the beginning of the row's text.
    salt, shift = keys[row], start - piece.bounds[row]
    out = np.full(n, -1, np.int32)
    node = lattice.end[word]
    while len(node):
        where = (shift + lattice.depth[node]).astype(np.uint64)
        chance = (mix(salt + where * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) / 2.0**53
        arc = lattice.draw(node, chance)
        node = lattice.tail[arc]
        out[start + lattice.depth[node]] = lattice.piece[arc]
        more = lattice.depth[node] > 0
        node, salt, shift, start = node[more], salt[more], shift[more], start[more]
    filled = np.flatnonzero(out >= 0)
    return out[filled], np.searchsorted(filled, piece.bounds)


def _spelled(numbers: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that pieces spell, and where those of each piece begin (and the last ends)."""
    offsets = vocabulary.offsets
    size = offsets[numbers + 1] - offsets[numbers]
    stop = np.concatenate([[0], np.cumsum(size)])
    return vocabulary.data[np.arange(stop[-1]) - np.repeat(stop[:-1] - offsets[numbers], size)], stop


def _salted(docs: DataFrame, key: str, seed: int) -> DataFrame:
    """``docs`` with a last column of random bits that depend on the key and the seed alone."""
    return docs.withColumn(free_name(docs, "salt"), F.xxhash64(F.lit(seed), F.col(key).cast("string")))


def _encoded(batches: Iterable[pa.RecordBatch], text: str, vocabulary: Vocabulary) -> Iterator[tuple[Piece, np.ndarray, np.ndarray, pa.ListArray]]:
    """For rows with a salt: the piece of the batch, all sampled pieces, where each row's begin, and the rows' lists."""
    for piece in pieces(batches, text, limit=ENCODED_BYTES):
        salt = piece.rows.column(piece.rows.num_columns - 1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        numbers, first = _sampled(piece, salt, vocabulary)
        null = piece.rows.column(piece.rows.schema.get_field_index(text)).is_null()
        yield piece, numbers, first, pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(numbers), mask=null)


def with_pieces(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", column: str = "pieces", text: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` with the numbers of the pieces of a sampled segmentation of each text.

    Null texts have null pieces, empty ones none. Rows with the same key and text have the same
    segmentation; another ``seed`` gives other samples. A ``column`` of that name is replaced.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    shape = T.StructType([*docs.schema, T.StructField(column, T.ArrayType(T.IntegerType()))])

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, _, lists in _encoded(batches, text, shared.value):
            yield pa.RecordBatch.from_arrays([*piece.rows.columns[:-1], lists], shape.names)

    return _salted(docs, key, seed).mapInArrow(sample, shape)


def with_decoded(rows: DataFrame, vocabulary: Vocabulary, pieces_column: str = "pieces", column: str = "decoded") -> DataFrame:
    """``rows`` with the text that their pieces spell; null pieces spell null. A ``column`` of that name is replaced."""
    rows = rows.drop(column)
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    shape = T.StructType([*rows.schema, T.StructField(column, T.StringType())])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 100) for b in batches for i in range(0, b.num_rows, 100)):
            lists = batch.column(batch.schema.get_field_index(pieces_column))
            spelled, stop = _spelled(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), shared.value)
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            bounds = stop[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
            valid = pa.array(lists.is_valid().to_numpy(zero_copy_only=False))
            texts = pa.StringArray.from_buffers(len(lists), pa.py_buffer(bounds.tobytes()), pa.py_buffer(spelled.tobytes()))
            texts = pc.if_else(valid, texts, pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], shape.names)

    return rows.mapInArrow(decode, shape)


def default_vocabulary() -> Vocabulary:
    """The piece vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def segmentation_report(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Encode every text and decode it again: key, n_pieces, pieces, lossless.

    Each task decodes what it has just encoded, so texts and pieces pass through one Python process.
    """
    docs = docs.select(key, "text")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, numbers, first, lists in _encoded(batches, "text", shared.value):
            spelled, stop = _spelled(numbers, shared.value)
            bounds = stop[first]
            equal = [np.array_equal(spelled[a:b], piece.data[c:d]) for a, b, c, d in zip(bounds[:-1], bounds[1:], piece.bounds[:-1], piece.bounds[1:])]
            yield pa.RecordBatch.from_arrays([piece.rows.column(0), pa.array(np.diff(first), pa.int64()), lists, pa.array(equal, pa.bool_())], [key, "n_pieces", "pieces", "lossless"])

    kind = docs.schema[key].dataType.simpleString()
    return _salted(docs, key, seed).mapInArrow(check, f"`{key}` {kind}, n_pieces long, pieces array<int>, lossless boolean")
