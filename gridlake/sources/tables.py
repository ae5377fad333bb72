"""Reading the stored input tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files). Reads
are plain Parquet scans, so Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as an append-only stream of files.

    The path is given as a glob so that a table stored as one file works as well as a
    folder of part files; new files that match are picked up by later triggers.
    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is taken in
    steps of bounded size (an available-now trigger still drains all of it).
    """
    parent, _, base = table_path(root, name).rpartition("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{parent}/{{{base}}}")
