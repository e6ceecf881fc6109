"""File exports for downstream consumers: CSV folders and JSON Lines."""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aridlake.sources.feeds import CSV_TEXT, conform_schema
from aridlake.sources.storage import first_line, list_names

CSV_OPTIONS = {"header": "true", "nullValue": "", "escape": "\"",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
               "encoding": "UTF-8"}

# Absent values read as a mark that no text holds, so that empty texts stay texts.
READ_OPTIONS = {"nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as ``True`` / ``False`` text, everything else as Spark writes it."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(F.col(f.name), F.lit("True"))
                        .when(~F.col(f.name), F.lit("False")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header line (one part file per task)."""
    _csv_ready(df).write.mode("errorifexists").options(**CSV_OPTIONS, emptyValue="\"\"").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back with its declared types."""
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType)
                      else f.dataType, True) for f in schema.fields])
    df = (spark.read.schema(text_schema).options(**CSV_OPTIONS | READ_OPTIONS)
          .option("enforceSchema", "false").option("mode", "FAILFAST").csv(path))
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(F.col(f.name) == "True", F.lit(True))
                        .when(F.col(f.name) == "False", F.lit(False)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, UTF-8, non-ASCII text not escaped."""
    (df.write.mode("errorifexists").option("encoding", "UTF-8")
     .option("ignoreNullFields", "false").json(path))


def round_trip_differences(source: DataFrame, read_back: DataFrame) -> int:
    """Rows present on one side only, counting multiplicity (0 means an exact round trip)."""
    return source.exceptAll(read_back).count() + read_back.exceptAll(source).count()


def read_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """All CSV files of a folder as text columns, each file read under its own header.

    Files may order their columns differently; a column that a file lacks is NULL there.
    """
    headers = defaultdict(list)
    for name in sorted(list_names(spark, path)):
        if name[0] not in "._" and (header := first_line(spark, f"{path}/{name}")):
            headers[header].append(f"{path}/{name}")
    if not headers:
        raise FileNotFoundError(f"no CSV file with a header in {path}")
    parts = []
    for header, files in headers.items():
        names = next(csv.reader([header]))
        text = T.StructType([T.StructField(c.strip(), T.StringType()) for c in names])
        parts.append(spark.read.schema(text).options(**CSV_TEXT, mode="FAILFAST").csv(files))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read the CSV files of a warehouse table, whatever the order of their columns.

    Returns the rows with the table's declared types and the values that did not fit.
    """
    return conform_schema(read_csv_rows(spark, path), schema)


def append_load(df: DataFrame, path: str, batch_rows: int = 5_000_000,
                partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path`` in files of at most ``batch_rows`` rows."""
    writer = df.write.mode("append").option("maxRecordsPerFile", batch_rows)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
