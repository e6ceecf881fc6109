"""Versioned Parquet tables with atomic publication.

A table lives in a folder with immutable version folders and a ``_commits``
folder. Publishing writes a new version folder with Spark, then creates the
next commit marker, a tiny file naming that version. Creating a file whose
name is new is atomic on HDFS and object stores alike, so a reader that
takes the highest commit sees either the complete old version or the
complete new one, never a mix or an empty table. A version whose commit was
never written (a failed or stopped run) is simply never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Create a small file; fails if it exists and ``overwrite`` is false."""
    fs, hpath, jvm = _fs(spark, path)
    out = fs.create(hpath, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """First line of a text file, without a byte order mark."""
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return (line or "").removeprefix("\ufeff")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath, _ = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def _typed(df: DataFrame, columns: list) -> DataFrame:
    """Select ``columns`` ([name, type] pairs) in order, restoring declared types.

    Partition columns come back from folder names with inferred types, so
    every column is cast to the type recorded at publication.
    """
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])


class VersionedTable:
    """A table published by atomic commits of immutable versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits = f"{self.path}/_commits"

    def _commit_numbers(self) -> list[int]:
        nums = []
        for name in list_names(self.spark, self.commits):
            if name.endswith(".json") and name[:-5].isdigit():
                nums.append(int(name[:-5]))
        return sorted(nums)

    def current_version(self) -> dict | None:
        """The latest committed version's record, or None if nothing is published."""
        nums = self._commit_numbers()
        if not nums:
            return None
        return json.loads(read_text(self.spark, f"{self.commits}/{nums[-1]:020d}.json"))

    def is_empty(self) -> bool:
        return self.current_version() is None

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        df = self.spark.read.option("basePath", version["location"]).parquet(version["location"])
        return _typed(df, version["columns"])

    def stage(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, not yet visible version; returns its location."""
        location = f"{self.path}/v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        return location

    def commit(self, location: str, columns: list, extra: dict | None = None) -> int:
        """Make ``location`` the current version by creating the next commit marker.

        Creating the marker fails if another writer took the same number, so
        two concurrent publishers cannot both win.
        """
        nums = self._commit_numbers()
        nxt = (nums[-1] + 1) if nums else 0
        record = {"location": location, "columns": columns}
        record.update(extra or {})
        write_text(self.spark, f"{self.commits}/{nxt:020d}.json", json.dumps(record))
        return nxt

    def prepare(self, df: DataFrame, partition_by: list[str] | None = None
                ) -> tuple[DataFrame, Callable[[], int]]:
        """Stage ``df``; returns the staged rows and a function that commits them."""
        location = self.stage(df, partition_by)
        columns = [[f.name, f.dataType.simpleString()] for f in df.schema.fields]
        staged = _typed(self.spark.read.option("basePath", location).parquet(location), columns)
        return staged, lambda: self.commit(location, columns)

    def publish(self, df: DataFrame, partition_by: list[str] | None = None,
                validate=None) -> DataFrame:
        """Stage ``df``, validate the staged data, then commit it.

        ``validate`` receives the staged DataFrame and raises to refuse the
        version; readers then stay on the previous version.
        """
        staged, commit = self.prepare(df, partition_by)
        if validate is not None:
            validate(staged)
        commit()
        return staged
