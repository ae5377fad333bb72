"""Tables made of parts, with changes that apply to several tables at once or not at all.

Each table is a set of parts, for example one for each landed batch or each day, and each
part is a folder of Parquet files that never changes. The journal lists the current parts of
all tables. A change first writes the new parts to folders of their own, then adds one
version of the journal that names them. Until that version is complete readers see the
tables as they were, so a job that stops half way has changed nothing and is simply run
again. One job at a time may change the tables of a journal.

The journal has an entry for each part: days or batches times tables, some thousands a year.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column of every stored table that names the part of a row.
PART = "_part"
_ENTRIES = "table_name STRING, table_schema STRING, parts ARRAY<STRUCT<part: STRING, folder: STRING>>"


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory()] if files.exists(folder) else []


def complete_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The versions ``v=<number>-<attempt>`` in ``path`` that were written to the end, in order."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{path}/v=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    names = sorted(s.getPath().getParent().getName() for s in found)
    return {int(name[2:].split("-")[0]): f"{path}/{name}" for name in names}


def new_version(path: str, number: int) -> str:
    """A folder for version ``number`` in ``path`` that no stopped attempt has written to."""
    return f"{path}/v={number:09d}-{uuid.uuid4().hex}"


class Journal:
    """The tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._known: tuple[int, dict] = (0, {})

    def _entries(self) -> tuple[int, dict[str, tuple[str, dict[str | None, str]]]]:
        versions = complete_versions(self.spark, f"{self.root}/_journal")
        number = max(versions, default=0)
        if number != self._known[0]:
            rows = self.spark.read.schema(_ENTRIES).json(versions[number]).collect()
            self._known = number, {r.table_name: (r.table_schema, {p.part: p.folder for p in r.parts}) for r in rows}
        return number, dict(self._known[1])

    def version(self) -> int:
        """How many changes were made."""
        return self._entries()[0]

    def parts(self, table: str) -> dict[str | None, str]:
        """The folder of each current part of ``table``."""
        return self._entries()[1].get(table, ("", {}))[1]

    def read(self, table: str, parts: list[str | None] | None = None) -> DataFrame:
        """The rows of ``table``, or of those of its ``parts`` that exist, with the column ``_part``."""
        schema, current = self._entries()[1][table]
        folders = [f for p, f in current.items() if parts is None or p in parts]
        shape = T.StructType.fromJson(json.loads(schema))
        return self.spark.read.schema(shape).parquet(*folders) if folders else self.spark.createDataFrame([], shape)

    def stage(self, rows: DataFrame, part: Column, keys: list[str] | None = None) -> "Staged":
        """Write ``rows`` to new parts named by the text of ``part`` that no table has yet.

        With ``keys``, each file of a part holds a range of them, so that filters on them skip files.
        """
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        rows = rows.withColumn(PART, part.cast("string"))
        # The letter in front tells an empty name from a missing one.
        named = rows.withColumn("part", F.concat(F.lit("p"), PART))
        # Otherwise tasks get whole small parts or pieces of large ones, by their measured size.
        named = named.repartitionByRange("part", *keys).sortWithinPartitions("part", *keys) if keys else named.hint("rebalance", "part")
        named.write.partitionBy("part").parquet(folder)
        names = [n for n in subfolders(self.spark, folder) if n.startswith("part=")]
        value = lambda name: None if name == "part=__HIVE_DEFAULT_PARTITION__" else unquote(name[len("part=p"):])
        return Staged(self.spark, rows.schema, folder, {value(n): f"{folder}/{n}" for n in names})

    def commit(self, changes: dict[str, "Staged"], removed: dict[str, list[str | None]] | None = None) -> None:
        """Drop the ``removed`` parts of tables and put the staged ones in place, all at once.

        A staged part replaces the table's part of the same name; all others stay.
        """
        number, entries = self._entries()
        for table, parts in (removed or {}).items():
            if table in entries:
                schema, current = entries[table]
                entries[table] = schema, {p: f for p, f in current.items() if p not in parts}
        for table, staged in changes.items():
            entries[table] = staged.schema.json(), entries.get(table, ("", {}))[1] | staged.parts
        rows = [(table, schema, list(parts.items())) for table, (schema, parts) in entries.items()]
        self.spark.createDataFrame(rows, _ENTRIES).coalesce(1).write.json(new_version(f"{self.root}/_journal", number + 1))


class Staged:
    """Parts that were written to ``folder`` but belong to no table yet."""

    def __init__(self, spark: SparkSession, schema: T.StructType, folder: str, parts: dict[str | None, str]):
        self.spark, self.schema, self.folder, self.parts = spark, schema, folder, parts

    def read(self) -> DataFrame:
        if not self.parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder).drop("part")
