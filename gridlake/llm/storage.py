"""Byte files that tasks write and read in the shared folder, besides Spark's own tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_TASKS = 100_000


def open_store(url: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URL or local path, and the path in it."""
    return fs.FileSystem.from_uri(url if "://" in url or url.startswith("file:") else f"file://{url}")


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """A new file in ``folder`` under a name that no other attempt of the task uses."""
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20) as out:
        yield name, out


def byte_ranges(files: DataFrame, block_bytes: int) -> DataFrame:
    """One row for each block of ``block_bytes`` of each file: file, length, start.

    ``files`` has the columns file and length. Each block gets a task of its own, up to
    ``MOST_TASKS``; beyond that, tasks get several. Files without bytes have no blocks.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))
    blocks = files.where(F.col("length") > 0).select("file", "length", F.explode(starts).alias("start"))
    count = files.agg(F.sum(F.ceil(F.col("length") / block_bytes))).first()[0] or 1
    return blocks.repartition(int(min(count, MOST_TASKS)))
