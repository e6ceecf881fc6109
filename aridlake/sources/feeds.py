"""Readers for the raw feeds, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aridlake import schemas


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read feed ``name`` stored as ``<base>/<name>.parquet``.

    The declared schema is applied on read: Parquet columns are matched by
    name, so column order in the file does not matter, and a missing column
    reads as NULL rather than shifting the others.
    """
    schema = schemas.FEEDS[name]
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{name}.parquet")


CSV_TEXT = {"header": "true", "encoding": "UTF-8", "escape": "\"", "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            # Absent values read as a mark that no text holds, so that empty texts stay texts.
            "nullValue": "\u0000", "emptyValue": ""}


def read_csv_feed(spark: SparkSession, path: str, name: str, names: dict[str, str] | None = None) -> DataFrame:
    """Read the CSV landing files of feed ``name`` below ``path``.

    Columns are bound by the header, which all files share; ``names`` maps columns of
    the feed to other names there. Values are cast from text, so time stamps keep any
    fraction of a second, and one that does not fit its type reads as NULL.
    """
    options = CSV_TEXT | {"recursiveFileLookup": "true"}
    header = spark.read.options(**options).csv(path).columns
    text = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).options(
        **options, enforceSchema="false", mode="FAILFAST").csv(path)
    return _as_feed(text, name, names or {})


def read_json_feed(spark: SparkSession, path: str, name: str, multiline: bool = False,
                   names: dict[str, str] | None = None) -> DataFrame:
    """Read the JSON files of feed ``name`` below ``path``: arrays (``multiline``) or JSON Lines."""
    names = names or {}
    numbers = (T.DoubleType, T.LongType, T.IntegerType, T.BooleanType)
    schema = T.StructType([T.StructField(names.get(f.name, f.name), f.dataType if isinstance(f.dataType, numbers)
                                         else T.StringType()) for f in schemas.FEEDS[name].fields])
    rows = spark.read.schema(schema).options(multiLine=multiline, recursiveFileLookup=True).json(path)
    return _as_feed(rows, name, names)


def _as_feed(rows: DataFrame, name: str, names: dict[str, str]) -> DataFrame:
    """Columns of ``rows`` under the feed's names and with its types."""
    back = {other: own for own, other in names.items()}
    return conform_schema(rows.withColumnsRenamed(back), schemas.FEEDS[name])[0]


# The column that says when a row of a feed arrived.
ARRIVAL = {"station_registry": "updated_at", "hourly_readings": "received_at", "rain_notifications": "issued_at",
           "daily_observations": "submitted_at"}


class Feeds:
    """Lazy access to the five raw feeds under one folder.

    With ``until``, a mapping of feed names to time stamps, only rows that had
    arrived by then are read; with ``after``, only later ones.
    """

    def __init__(self, spark: SparkSession, base: str, until: dict | None = None, after: dict | None = None):
        self.spark = spark
        self.base = base
        self.until, self.after = until or {}, after or {}

    def _read(self, name: str) -> DataFrame:
        df = read_feed(self.spark, self.base, name)
        if name in self.until:
            df = df.where(F.col(ARRIVAL[name]) <= F.lit(self.until[name]))
        return df.where(F.col(ARRIVAL[name]) > F.lit(self.after[name])) if name in self.after else df

    @property
    def registry(self) -> DataFrame:
        return self._read("station_registry")

    @property
    def readings(self) -> DataFrame:
        return self._read("hourly_readings")

    @property
    def notifications(self) -> DataFrame:
        return self._read("rain_notifications")

    @property
    def observations(self) -> DataFrame:
        return self._read("daily_observations")

    @property
    def zones(self) -> DataFrame:
        return self._read("zone_regions")

    def obs_span(self):
        """Smallest and largest observed date of the daily feed."""
        row = self.observations.agg(F.min("obs_date"), F.max("obs_date")).first()
        return row[0], row[1]


def typed_rows(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name and order.

    Columns absent from ``df`` become NULL, and so does a value that does not fit its
    declared type (for example a decimal overflow). The extra column ``_misfits`` lists
    the names and texts of such values.
    """
    present = set(df.columns)
    cast = {f.name: F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)
            for f in schema.fields}
    misfits = [F.when(F.col(c).isNotNull() & cast[c].isNull(), F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))) for c in cast if c in present]
    empty = F.array().cast("array<struct<column_name: string, value: string>>")
    return df.select(*[value.alias(c) for c, value in cast.items()],
                     (F.filter(F.array(*misfits), lambda x: x.isNotNull()) if misfits else empty).alias("_misfits"))


def conform_schema(df: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` with the types of ``schema``, and one row per value that did not fit."""
    typed = typed_rows(df, schema)
    return typed.drop("_misfits"), typed.select(F.explode("_misfits").alias("_f")).select("_f.column_name", "_f.value")
