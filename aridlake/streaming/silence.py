"""Alarms for stations that stop sending, kept from a stream of readings.

What is stored of a station are its active spans: runs of readings without a silence
between them. A new reading lies in a span, extends one, joins two or begins one, so
late readings, re-sends and any order of arrival lead to the same spans. The gaps
between them are the silences.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aridlake.operators.ingest import reading_keys
from aridlake.plans.update import compare
from aridlake.sources.table_set import TableSet
from aridlake.streaming.feeds import _run, read_landing

SPANS = "st_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"


def _micros(ts: str) -> F.Column:
    return F.unix_micros(F.col(ts).cast("timestamp"))


def batch_spans(readings: DataFrame, silence: dt.timedelta) -> DataFrame:
    """First and last reading of every station in periods as long as a silence.

    Readings of one period belong to one span. This leaves a row per station and
    period, however often a station sends.
    """
    length = silence // dt.timedelta(microseconds=1)
    period = F.floor(_micros("reading_ts") / F.lit(length)).alias("period")
    return readings.groupBy("st_id", period).agg(
        F.min("reading_ts").alias("first_ts"), F.max("reading_ts").alias("last_ts")).drop("period")


def merge_spans(spans: DataFrame, silence: dt.timedelta) -> DataFrame:
    """Join overlapping spans of a station, and those no further apart than ``silence``."""
    before = Window.partitionBy("st_id").orderBy("first_ts", "last_ts")
    reach = F.max("last_ts").over(before.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reach.isNull() | (F.col("first_ts") > reach + F.lit(silence)), 1).otherwise(0)
    numbered = spans.withColumn("_new", begins).withColumn("_span", F.sum("_new").over(before.rowsBetween(
        Window.unboundedPreceding, 0)))
    return numbered.groupBy("st_id", "_span").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")).drop(
        "_span")


def standing_alarms(spans: DataFrame, silence: dt.timedelta, clock: dt.datetime) -> DataFrame:
    """The silences between spans, and those after the last one that are long enough at ``clock``."""
    resumed = F.lead("first_ts").over(Window.partitionBy("st_id").orderBy("first_ts"))
    alarm_at = F.col("silent_from") + F.lit(silence)
    return spans.select("st_id", F.col("last_ts").alias("silent_from"), resumed.alias("resumed_at")).where(
        F.col("resumed_at").isNotNull() | (F.lit(clock).cast("timestamp_ntz") > alarm_at)).select(
            "st_id", "silent_from", alarm_at.alias("alarm_at"), "resumed_at")


def station_silence_alarms(spark: SparkSession, landing: str, registry: DataFrame, state: str,
                           silence: dt.timedelta = dt.timedelta(hours=24), max_files: int = 32) -> DataFrame:
    """Stream the readings below ``landing`` and keep the alarms of silent stations.

    The clock is the latest reading of any known station. ``alarms`` holds the silences
    that stand; ``alarm_events`` what each batch raised (insert), corrected (update) or
    withdrew (delete). Spans, alarms, events and the batch's number are published by one
    commit, so a batch that is replayed after a stop is neither lost nor counted twice.
    """
    tables = TableSet(spark, f"{state}/silence")

    def process(batch: DataFrame, batch_id: int) -> None:
        change = tables.change()
        notes = change.before["notes"]
        if notes.get("batch", -1) >= batch_id:
            return
        spans, alarms = change.read("spans"), change.read("alarms")
        new = batch_spans(reading_keys(batch, registry), silence)
        spans = change.replace("spans", merge_spans(new if spans is None else new.unionByName(spans), silence))
        latest = spans.agg(F.max("last_ts")).first()[0]
        now = change.replace("alarms", standing_alarms(spans, silence, latest))
        events = compare(now.limit(0) if alarms is None else alarms, now, ["st_id", "silent_from"])
        change.replace_partitions("alarm_events", events.withColumn("batch", F.lit(batch_id)), ["batch"])
        change.commit({"batch": batch_id})

    _run(read_landing(spark, landing, "hourly_readings", max_files), process, f"{state}/_checkpoints/silence")
    alarms = tables.read("alarms")
    if alarms is None:
        return standing_alarms(spark.createDataFrame([], SPANS), silence, dt.datetime.min)
    return alarms
