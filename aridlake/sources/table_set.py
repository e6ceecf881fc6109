"""Parquet tables that change together, published by one commit.

Each commit is a small file that names the files of every table. Readers take the
latest one, so they see all tables before a change or all tables after it, also when
a run stops between two writes. Partitioned tables are recorded by partition: a
change writes the partitions that it touches, and the others keep their files.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aridlake.sources.storage import list_names, read_text, write_text


class TableSet:
    """The tables published under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def state(self) -> dict:
        """The latest commit: its number, the files of each table, and notes of the run that made it."""
        numbers = [int(n[:-5]) for n in list_names(self.spark, f"{self.root}/_commits") if n[:-5].isdigit()]
        if not numbers:
            return {"number": -1, "tables": {}, "notes": {}}
        return json.loads(read_text(self.spark, f"{self.root}/_commits/{max(numbers):020d}.json"))

    def names(self) -> list[str]:
        return sorted(self.state()["tables"])

    def read(self, name: str, state: dict | None = None) -> DataFrame | None:
        """The published rows of a table, or None if it was never published."""
        record = (state or self.state())["tables"].get(name)
        return None if record is None else self.load(record)

    def load(self, record: dict) -> DataFrame:
        """Rows of the files in ``record``, with the column types that they were written with."""
        types = ", ".join(f"`{c}` {t}" for c, t in record["columns"])
        folders = defaultdict(list)
        for part, base in record["files"].items():
            folders[base].append(f"{base}/{part}".rstrip("/"))
        if not folders:
            return self.spark.createDataFrame([], types)
        # Partition columns are read from folder names, the others with their declared types.
        schema = T.StructType([f for f in T.StructType.fromDDL(types) if f.name not in record["partition_by"]])
        parts = [self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
                 for base, paths in sorted(folders.items())]
        return reduce(DataFrame.unionByName, parts).select(
            *[F.col(c).cast(t).alias(c) for c, t in record["columns"]])

    def change(self) -> Change:
        """Begin a change on top of the latest commit."""
        return Change(self)


class Change:
    """New files of some tables, visible to this run until ``commit`` shows them to all."""

    def __init__(self, tables: TableSet):
        self.tables = tables
        self.before = tables.state()
        self.after = dict(self.before["tables"])

    def read(self, name: str) -> DataFrame | None:
        """A table as it will be after the change."""
        return self.tables.read(name, {"tables": self.after})

    def _partitions(self, folder: str, depth: int) -> list[str]:
        found = [""]
        for _ in range(depth):
            found = [f"{part}/{name}".lstrip("/") for part in found
                     for name in list_names(self.tables.spark, f"{folder}/{part}") if "=" in name]
        return found

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the whole new table."""
        self.after.pop(name, None)
        return self.replace_partitions(name, df, partition_by)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` in place of the partitions that it has rows in; returns the whole table."""
        keys = partition_by or []
        folder = f"{self.tables.root}/{name}/v-{uuid.uuid4().hex}"
        df.write.partitionBy(*keys).parquet(folder)
        stored = self.after.get(name, {"files": {}})["files"]
        self.after[name] = {"columns": [[f.name, f.dataType.simpleString()] for f in df.schema], "partition_by": keys,
                            "files": stored | {part: folder for part in self._partitions(folder, len(keys))}}
        return self.read(name)

    def commit(self, notes: dict | None = None) -> None:
        """Show the change to readers. Fails if another run has committed since this one began."""
        if self.after == self.before["tables"] and (notes or {}) == self.before["notes"]:
            return
        number = self.before["number"] + 1
        record = {"number": number, "tables": self.after, "notes": notes or {}}
        write_text(self.tables.spark, f"{self.tables.root}/_commits/{number:020d}.json", json.dumps(record))
