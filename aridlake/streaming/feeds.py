"""Streaming jobs over landing folders of the raw feeds.

Each job reads its landing folder as a Structured Streaming file source
with the feed's fixed schema, processes every micro-batch with
``foreachBatch`` and keeps its progress in a checkpoint folder, so a stopped
job restarts where it left off. Micro-batches reuse the batch ingest
operators, then merge into served tables with idempotent partition
upserts: replaying a batch after a crash changes nothing, and nothing is
counted twice because derived rows are recomputed for the touched
partitions instead of incremented.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridlake import schemas
from aridlake.functions.numeric import round_ratio, units_to_decimal
from aridlake.operators import ingest as I
from aridlake.operators import readings as RD
from aridlake.operators.joins import lookup_join
from aridlake.sources import storage
from aridlake.sources.storage import VersionedTable
from aridlake.streaming.upsert import (keep_latest, read_served, replace_partitions,
                                       upsert)

# Clean readings are partitioned by a period of the reading time and a hash
# bucket of (station, day), so a late reading rewrites one partition, not a
# whole period. Every station-day lies whole in one partition (the rollup of
# a touched partition is complete), while a station that floods the feed is
# spread over all buckets day by day. The grain is a volume choice: a month
# and a few buckets suit small feeds; a large network wants daily periods and
# hundreds of buckets so that one partition stays in the tens of megabytes.
STATION_BUCKETS = 4
PERIOD_FORMAT = "yyyy-MM"


def read_landing(spark: SparkSession, path: str, feed: str, max_files: int = 32) -> DataFrame:
    """Stream the Parquet files landing under ``path`` (any depth), oldest first."""
    return (spark.readStream.schema(schemas.FEEDS[feed])
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files)
            .parquet(path))


def _bucket(station: str, day: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(F.col(station), day), F.lit(STATION_BUCKETS)).cast("int")


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    """Process everything that has landed, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _quarantine(df: DataFrame, root: str, batch_id: int) -> None:
    """Set-aside rows of one batch; rewriting the same batch folder keeps replays idempotent."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


# --------------------------------------------------------------------------- readings

READING_ORDER = ["received_at", "temp_c", "hum_pct", "wind_speed"]
READING_PARTS = ["period", "bucket"]


def _merge_readings(batch: DataFrame, registry: DataFrame, state: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into the clean readings table; returns the touched partitions and all their readings.

    Versions of a reading are settled while merging, so each row of a batch is shuffled once.
    """
    ing = I.usable_readings(batch, registry)
    _quarantine(ing.quarantine, f"{state}/readings_quarantine", batch_id)
    clean = ing.clean.withColumns({"period": F.date_format("reading_ts", PERIOD_FORMAT),
                                   "bucket": _bucket("st_id", F.to_date("reading_ts"))})
    merged = upsert(clean, f"{state}/readings_clean", ["st_id", "reading_ts"], READING_ORDER, READING_PARTS,
                    together=["st_id", *READING_PARTS])
    return merged.select(*READING_PARTS).distinct(), merged


def readings_daily_rollup(spark: SparkSession, landing: str, registry: DataFrame, state: str,
                          max_files: int = 32) -> DataFrame:
    """Keep the station-day rollup of the readings feed current as files land.

    Late, re-sent and revised readings replace their predecessor in the
    clean readings table; the rollup rows of every touched station-day
    partition are then recomputed and replaced.
    """
    out = f"{state}/readings_daily"

    def process(batch: DataFrame, batch_id: int) -> None:
        touched, readings = _merge_readings(batch, registry, state, batch_id)
        rows = RD.daily_rollup(readings).withColumns({
            "period": F.date_format("reading_date", PERIOD_FORMAT),
            "bucket": _bucket("st_id", F.col("reading_date"))})
        replace_partitions(rows, touched, out, READING_PARTS, "st_id")

    _run(read_landing(spark, landing, "hourly_readings", max_files), process,
         f"{state}/_checkpoints/readings_daily")
    return read_served(spark, out, "st_id", [
        "st_id", "reading_date", "temp_max", "temp_min", "temp_mean", "hum_mean", "wind_max",
        "n_readings", "n_temp"])


def readings_heat_alerts(spark: SparkSession, landing: str, registry: DataFrame, state: str,
                         max_files: int = 32, threshold: float = 40) -> DataFrame:
    """One heat alert per station-day, raised when a reading above ``threshold`` lands.

    New alerts of a batch (station-days without an event of an earlier batch) are
    appended to an event log once; later readings only update the alert row. An
    alert that was taken back and comes again gives no second event, and a batch
    that is replayed writes the same events again.
    """
    out, events = f"{state}/heat_alerts", f"{state}/heat_alert_events"
    cols = ["st_id", "reading_date", "first_ts", "peak_temp", "extreme"]

    def process(batch: DataFrame, batch_id: int) -> None:
        touched, readings = _merge_readings(batch, registry, state, batch_id)
        rows = RD.heat_alerts(readings, threshold).withColumns({
            "period": F.date_format("reading_date", PERIOD_FORMAT),
            "bucket": _bucket("st_id", F.col("reading_date"))})
        rows = rows.checkpoint(eager=True)
        new = rows.select(*cols)
        if storage.exists(spark, events):
            logged = spark.read.schema("st_id long, reading_date date, batch_id long").parquet(events)
            before = logged.where(F.col("batch_id") < batch_id).select("st_id", "reading_date")
            new = new.join(before, ["st_id", "reading_date"], "left_anti").select(*cols)
        new.write.mode("overwrite").parquet(f"{events}/batch_id={batch_id}")
        replace_partitions(rows, touched, out, READING_PARTS, "st_id")

    _run(read_landing(spark, landing, "hourly_readings", max_files), process,
         f"{state}/_checkpoints/heat_alerts")
    return read_served(spark, out, "st_id", cols)


def readings_latest_per_station(spark: SparkSession, landing: str, registry: DataFrame,
                                state: str, max_files: int = 32) -> DataFrame:
    """Serving table with the latest reading of every station.

    The table holds one row per station, so each batch publishes a complete
    new version and readers switch to it atomically. An older reading never
    replaces a newer one: rows compete on (reading_ts, received_at, values).
    """
    table = VersionedTable(spark, f"{state}/latest_reading")
    cols = ["st_id", "reading_ts", "temp_c", "hum_pct", "wind_speed", "received_at"]
    order = ["reading_ts", "received_at", "temp_c", "hum_pct", "wind_speed"]

    def process(batch: DataFrame, batch_id: int) -> None:
        ing = I.readings_ingest(batch, registry)
        _quarantine(ing.quarantine, f"{state}/readings_quarantine", batch_id)
        latest = keep_latest(ing.clean.select(*cols), ["st_id"], order)
        current = table.read()
        if current is not None:
            latest = keep_latest(current.unionByName(latest), ["st_id"], order)
        table.publish(latest.select(*cols))

    _run(read_landing(spark, landing, "hourly_readings", max_files), process,
         f"{state}/_checkpoints/latest_reading")
    return table.read()


# --------------------------------------------------------------------------- notifications

NOTIF_ORDER = ["issued_at", "precip_mm", "severity_index", "type_precip", "alert_msg"]


def notifications_zone_counts(spark: SparkSession, landing: str, registry: DataFrame,
                              zones: DataFrame, state: str, max_files: int = 32) -> DataFrame:
    """Running counts of alert station-days per zone, day and severity.

    Each batch merges its notifications into the current notification per
    station-day (a later one replaces an earlier one), then recomputes the
    counts of every touched month from that table. A revision that moves a
    station-day to another severity therefore retracts it from the old group.
    """
    current_path, out = f"{state}/notifications_current", f"{state}/zone_counts"
    station_zone = I.station_registry_upsert(registry, zones).select(
        F.col("station_id").alias("_sid"), "zone_geo")
    cols = ["zone_geo", "notif_date", "severity_index", "n_stations", "rain_total"]

    def process(batch: DataFrame, batch_id: int) -> None:
        ing = I.notifications_ingest(batch, registry)
        _quarantine(ing.quarantine, f"{state}/notifications_quarantine", batch_id)
        clean = ing.clean.drop("n_notifications").withColumn(
            "month", F.date_format("notif_date", "yyyy-MM"))
        upsert(clean, current_path, ["station_code", "notif_date"], NOTIF_ORDER, ["month"])
        touched = clean.select("month").distinct()
        cur = lookup_join(spark.read.parquet(current_path), touched, ["month"], "left_semi")
        cur = lookup_join(cur, station_zone, F.col("station_code") == F.col("_sid"), "left")
        rain_h = (F.col("precip_mm").try_cast("decimal(20,2)") * 100).cast("long")
        counts = cur.groupBy("month", "zone_geo", "notif_date", "severity_index").agg(
            F.count(F.lit(1)).alias("n_stations"),
            F.sum(rain_h).alias("_rain_h"))
        counts = counts.withColumn("rain_total", units_to_decimal(
            round_ratio(F.col("_rain_h"), F.lit(10).cast("long")), 1, 12)).drop("_rain_h")
        replace_partitions(counts, touched, out, ["month"], "n_stations")

    _run(read_landing(spark, landing, "rain_notifications", max_files), process,
         f"{state}/_checkpoints/zone_counts")
    return read_served(spark, out, "n_stations", cols)


# --------------------------------------------------------------------------- observations

OBS_COLUMNS = ["station_id", "obs_date", "temperature_max", "temperature_min",
               "temperature_moy", "humidite_moyenne", "precipitations_jour", "et0_mm",
               "submitted_at"]


def observations_upsert(spark: SparkSession, landing: str, registry: DataFrame, state: str,
                        max_files: int = 32) -> DataFrame:
    """Merge daily submissions into the clean station-day table, latest submission winning."""
    out = f"{state}/station_days"
    order = ["submitted_at"] + schemas.OBSERVATION_MEASURES

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = I.observations_kept(batch, registry)
        _quarantine(kept.quarantine, f"{state}/observations_quarantine", batch_id)
        clean = I.clean_observation_values(kept.clean).drop("n_submissions").withColumn(
            "month", F.date_format("obs_date", "yyyy-MM"))
        upsert(clean, out, ["station_id", "obs_date"], order, ["month"])

    _run(read_landing(spark, landing, "daily_observations", max_files), process,
         f"{state}/_checkpoints/station_days")
    return spark.read.parquet(out).select(*OBS_COLUMNS)
