"""Publishing ingest results and dimensions as stored tables.

Clean rows go to the table, set-aside rows (with their reason) to a
``_quarantine`` table beside it. Date-partitioned writes use the
``rebalance`` hint so adaptive execution sizes the files: a busy day is
split over several files and quiet days are not scattered into one file per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridlake.operators.ingest import Ingested, latest_readings
from aridlake.sources.storage import VersionedTable
from aridlake.streaming.upsert import keep_latest


# Rows of one date that a task takes; dates with more are spread over several tasks.
TASK_ROWS = 250_000


def gather(df: DataFrame, by: str, keys: list[str], rows: int = TASK_ROWS) -> DataFrame:
    """Bring the rows of each value of ``by`` into one task, or into several where they are more than ``rows``.

    Rows that agree in ``by`` and ``keys`` lie in the same task. The new column ``_part``
    numbers the tasks of a value. ``by`` has few values, such as dates.
    """
    parts = df.groupBy(F.col(by).alias("_by")).agg(F.ceil(F.count(F.lit(1)) / rows).alias("_parts"))
    counted = df.join(F.broadcast(parts), F.col(by).eqNullSafe(F.col("_by")))
    return counted.withColumn("_part", F.pmod(F.xxhash64(*keys), "_parts")).drop("_by", "_parts").repartition(by, "_part")


def write_partitioned(df: DataFrame, path: str, partition_col: str, gathered: bool = False) -> None:
    """Replace the partitions present in ``df`` (dynamic overwrite); others are kept.

    Re-running over the same input rewrites the same partitions with the same
    rows, so the table is unchanged. Rows that are ``gathered`` by partition
    are written where they lie.
    """
    rows = df if gathered else df.hint("rebalance", partition_col)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def publish_ingest(spark: SparkSession, ingested: Ingested, path: str, date_col: str,
                   partition_col: str, period: str = "day") -> DataFrame:
    """Store clean rows partitioned by the day (or month) of ``date_col``; quarantine the rest.

    Daily partitions suit the large readings table; the station-day and
    notification tables are far smaller and are kept in monthly partitions.
    """
    part = F.to_date(date_col) if period == "day" else F.date_format(date_col, "yyyy-MM")
    clean = ingested.clean.withColumn(partition_col, part)
    write_partitioned(clean, path, partition_col)
    ingested.quarantine.write.mode("overwrite").parquet(f"{path}_quarantine")
    return spark.read.parquet(path).select(*ingested.clean.columns)


def publish_readings(spark: SparkSession, usable: Ingested, path: str) -> DataFrame:
    """Store the latest version of each usable reading by day, and the rows set aside, like ``publish_ingest``.

    All versions of a reading are of one day, so one shuffle serves both to choose and to store them.
    """
    days = gather(usable.clean.withColumn("period", F.to_date("reading_ts")), "period", ["st_id", "reading_ts"])
    latest = latest_readings(days, together=("period", "_part")).drop("_part")
    write_partitioned(latest, path, "period", gathered=True)
    usable.quarantine.write.mode("overwrite").parquet(f"{path}_quarantine")
    return spark.read.parquet(path).select(*usable.clean.columns)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the stored table at ``path`` with ``df`` (a new committed version)."""
    return VersionedTable(df.sparkSession, path).publish(df)


def load_if_empty(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` only when nothing is stored yet; return what is stored."""
    table = VersionedTable(df.sparkSession, path)
    stored = table.read()
    if stored is None or stored.isEmpty():
        return table.publish(df)
    return stored


def merge_stations(current: DataFrame, path: str) -> DataFrame:
    """Merge current station rows into the stored station table by station_id.

    New stations are inserted, stored stations with an older version are
    replaced, the rest are kept; merging the same export again changes
    nothing. Of rows with the same ``updated_at`` the incoming one wins. The station table is master data (one row per station), so the
    merged table is published as one new version.
    """
    table = VersionedTable(current.sparkSession, path)
    stored = table.read()
    incoming = current.withColumn("_incoming", F.lit(1))
    merged = incoming if stored is None else stored.withColumn("_incoming", F.lit(0)).unionByName(incoming)
    merged = keep_latest(merged, ["station_id"], ["updated_at", "_incoming"])
    return table.publish(merged.select(*current.columns))
