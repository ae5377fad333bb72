"""Count tokens per document in flat token files that have no index.

A token file is a run of 16-bit token numbers in which an end-of-document number closes
each document. Tasks scan blocks of the files at once: numpy finds all end numbers of a
block in one comparison. A document may span blocks, so a prefix scan over the blocks of
a file carries on where the last end lay and how many documents ended before.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.frames import run_folder, written
from gridlake.llm.storage import byte_ranges, new_file, open_store

BLOCK_BYTES = 8 << 20
FILE_BYTES = 256 << 20
END_OF_DOCUMENT = 50256
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Where the vocabulary splits a text before merging, as its publisher states it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TYPE = np.dtype("<u2")


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file with a base64 token and its number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def write_token_files(
    docs: DataFrame, folder: str, ranks: dict[bytes, int], end: int = END_OF_DOCUMENT, key: str = "doc_id", file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Tokenize whole texts into token files in ``folder``; returns which documents each file holds.

    The result has the key, the file, the file's length in bytes at the end of the
    document's batch and the document's number in the file. A null text is a document
    without tokens. Strings that look like special tokens are ordinary text. Files of
    task attempts that failed stay behind but no row names them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        batches = (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256))
        batch = next(batches, None)
        while batch is not None:
            with new_file(folder, ".bin") as (name, out):
                size = number = 0
                while batch is not None and size < file_bytes:
                    for text in batch.column(1):
                        tokens = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=())
                        size += out.write(np.append(tokens, end).astype(_TYPE).tobytes())
                    n = batch.num_rows
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array([name] * n), pa.array([size] * n), pa.array(np.arange(number, number + n))],
                        ["key", "file", "length", "nth"],
                    )
                    number, batch = number + n, next(batches, None)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(write, f"`{key}` {kind}, file string, length long, nth long")


def scan_token_files(files: DataFrame, folder: str, end: int = END_OF_DOCUMENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document of the token files: file, nth (from 0 in its file), first_token, n_tokens.

    ``files`` has the columns file (a name in ``folder``) and length (bytes). Tokens
    after the last end number of a file are a document too. An empty file has none.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for block in batch.to_pylist():
                with store.open_input_file(f"{path}/{block['file']}") as source:
                    source.seek(block["start"])
                    tokens = np.frombuffer(source.read(min(block_bytes, block["length"] - block["start"])), _TYPE)
                ends = np.flatnonzero(tokens == end) + block["start"] // _TYPE.itemsize
                if block["start"] + block_bytes >= block["length"] and tokens[-1] != end:
                    ends = np.append(ends, block["length"] // _TYPE.itemsize)
                yield pa.RecordBatch.from_pylist([{"file": block["file"], "start": block["start"], "ends": ends}])

    blocks = byte_ranges(files, block_bytes).mapInArrow(scan, "file string, start long, ends array<long>")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({
        "done": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)),
        "last": F.coalesce(F.max(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).over(before), F.lit(-1)),
    })
    documents = blocks.select("file", "done", F.explode(F.arrays_zip(
        F.col("ends").alias("end"), F.concat(F.array("last"), F.col("ends")).alias("previous"),
        F.sequence(F.lit(0), F.size("ends")).alias("nth"),
    )).alias("d")).where("d.end is not null")
    return documents.select(
        "file", (F.col("done") + F.col("d.nth")).alias("nth"), (F.col("d.previous") + 1).alias("first_token"),
        (F.col("d.end") - F.col("d.previous") - 1).alias("n_tokens"),
    )


def token_counts(docs: DataFrame, vocabulary: str | None = None, key: str = "doc_id") -> DataFrame:
    """Tokenize documents into token files and count the tokens of each by scanning the files.

    One row per document: key, n_tokens, and the file and first token where its tokens
    lie. ``vocabulary`` is the path of a rank file; the default is a multilingual one in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    folder = run_folder(docs.sparkSession, "tokens")
    held = written(write_token_files(docs, folder, ranks, key=key), "token-documents")
    files = held.groupBy("file").agg(F.max("length").alias("length"))
    found = scan_token_files(files, folder)
    # Merged, not broadcast: the stored table is far smaller than its rows in memory.
    return held.select(key, "file", "nth").join(found.hint("merge"), ["file", "nth"]).select(key, "n_tokens", "file", "first_token")
