"""Ingesting landed source files, with a ledger that accounts for every row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridlake.operators.ingest import Ingested, notifications_ingest, usable_readings
from aridlake.plans.tables import publish_ingest, publish_readings
from aridlake.session import run_folder
from aridlake.sources.feeds import read_csv_feed, read_json_feed

# What the source files call columns of the feeds.
READING_NAMES = {"reading_ts": "timestamp"}
NOTIFICATION_NAMES = {"notif_date": "date"}


def arrival_ledger(feed: str, landed: DataFrame, ingested: Ingested, arrival: str) -> DataFrame:
    """Per arrival date: rows landed, kept, set aside, and superseded by another row.

    Superseded are re-sends of a row and versions that a later one replaced.
    """
    kinds = {"n_rows": landed, "n_clean": ingested.clean, "n_quarantined": ingested.quarantine}
    counts = [df.groupBy(F.to_date(arrival).alias("arrival_date")).count().withColumn("kind", F.lit(kind))
              for kind, df in kinds.items()]
    days = reduce(DataFrame.unionByName, counts).groupBy("arrival_date").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("count"))), F.lit(0)).alias(kind) for kind in kinds])
    return days.select(F.lit(feed).alias("feed"), "arrival_date", "n_rows", "n_clean",
                       (F.col("n_rows") - F.col("n_clean") - F.col("n_quarantined")).alias("n_superseded"), "n_quarantined")


def parsed_once(rows: DataFrame, path: str) -> DataFrame:
    """Rows of text files as a typed table at ``path``, so that later steps need not parse the files again."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ingest_landing_files(spark: SparkSession, landing: str, registry: DataFrame, root: str) -> DataFrame:
    """Ingest ``landing/hourly_readings`` (CSV) and ``landing/rain_notifications`` (JSON arrays).

    Files may lie in any subfolders, and how rows are spread over them does not matter.
    Writes the clean readings and notifications below ``root``, with the unusable rows
    and their reason beside them, and returns the ledger of both feeds. Another run over
    the same files writes the same tables. Each file is parsed once, except for headers.
    """
    typed = run_folder(spark, "landed")
    readings = parsed_once(read_csv_feed(spark, f"{landing}/hourly_readings", "hourly_readings", READING_NAMES),
                           f"{typed}/hourly_readings")
    notes = parsed_once(read_json_feed(spark, f"{landing}/rain_notifications", "rain_notifications", True,
                                       NOTIFICATION_NAMES), f"{typed}/rain_notifications")
    readings_path, notes_path = f"{root}/releves_meteo", f"{root}/notifications"
    stored = Ingested(publish_readings(spark, usable_readings(readings, registry), readings_path),
                      spark.read.parquet(f"{readings_path}_quarantine"))
    stored_notes = Ingested(
        publish_ingest(spark, notifications_ingest(notes, registry), notes_path, "notif_date", "period", "month"),
        spark.read.parquet(f"{notes_path}_quarantine"))
    return arrival_ledger("releves_meteo", readings, stored, "received_at").unionByName(
        arrival_ledger("notifications", notes, stored_notes, "issued_at"))
