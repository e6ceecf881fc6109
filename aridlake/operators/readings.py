"""Analytics over the hourly readings feed, the largest table.

One station floods the feed (about a tenth of all rows), so nothing here is
keyed or windowed by station alone over raw readings: per-station results
are hash aggregates whose partial step collapses the hot station map-side
before the shuffle, and station-day results are keyed by (station, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aridlake.functions import numeric as N
from aridlake.operators.joins import lookup_join


def daily_rollup(readings: DataFrame) -> DataFrame:
    """Station-day extremes and means of the clean readings.

    The mean temperature is the exact mean of one-decimal values (summed in
    integer hundredths), returned as a double.
    """
    t_h = N.hundredths(F.col("temp_c"))
    h_h = N.hundredths(F.col("hum_pct"))
    return (readings.groupBy("st_id", F.to_date("reading_ts").alias("reading_date"))
            .agg(F.max("temp_c").alias("temp_max"), F.min("temp_c").alias("temp_min"),
                 (F.sum(t_h) / F.count(t_h) / 100).alias("temp_mean"),
                 (F.sum(h_h) / F.count(h_h) / 100).alias("hum_mean"),
                 F.max("wind_speed").alias("wind_max"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.count("temp_c").alias("n_temp")))


def backfill_station_days(days: DataFrame, rollup: DataFrame, notifications: DataFrame) -> DataFrame:
    """Submitted station-days and those known from the sensors only, gaps filled from the other feeds.

    Submitted values never change. Humidity and wind come from the day's readings and
    rain from its notification. The three temperatures belong together: they are
    filled from the readings only when all three are missing.
    """
    key = ["station_id", "obs_date"]
    sensors = rollup.withColumnsRenamed({"st_id": "station_id", "reading_date": "obs_date"})
    rain = notifications.select(F.col("station_code").alias("station_id"), F.col("notif_date").alias("obs_date"), "precip_mm")
    df = days.withColumn("submitted", F.lit(True)).join(sensors, key, "full").join(rain, key, "left")
    temperatures = {"temperature_max": "temp_max", "temperature_min": "temp_min", "temperature_moy": "temp_mean"}
    none = F.coalesce(*temperatures).isNull()
    return df.select(
        *key, F.coalesce("submitted", F.lit(False)).alias("submitted"),
        *[F.when(none, F.col(other)).otherwise(F.col(own)).alias(own) for own, other in temperatures.items()],
        F.coalesce("humidite_moyenne", "hum_mean").alias("humidite_moyenne"),
        F.coalesce("precipitations_jour", "precip_mm").alias("precipitations_jour"),
        F.coalesce("wind_speed_max", "wind_max").alias("wind_speed_max"))


def completeness(readings: DataFrame) -> DataFrame:
    """Clock hours covered and missing per station-day.

    Distinct hours are counted as the population count of a 24-bit mask
    built with ``bit_or``, which aggregates partially (no distinct shuffle).
    """
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.hour("reading_ts"))
    agg = (readings.groupBy("st_id", F.to_date("reading_ts").alias("reading_date"))
           .agg(F.bit_or(mask).alias("_mask"), F.count(F.lit(1)).alias("n_readings")))
    n_hours = F.bit_count(F.col("_mask")).cast("int")
    return agg.select("st_id", "reading_date", n_hours.alias("n_hours"),
                      (F.lit(24) - n_hours).alias("missing_hours"), "n_readings")


def late_arrivals(raw_readings: DataFrame, late_hours: float = 24) -> DataFrame:
    """Late and early arrivals per station-day of the raw feed (duplicates included)."""
    df = raw_readings.where(F.col("reading_ts").isNotNull())
    delay_s = (F.unix_micros(F.to_timestamp("received_at"))
               - F.unix_micros(F.to_timestamp("reading_ts"))) / 1e6
    df = df.withColumn("_delay", delay_s)
    agg = (df.groupBy("st_id", F.to_date("reading_ts").alias("reading_date"))
           .agg(F.count_if(F.col("_delay") > late_hours * 3600).alias("n_late"),
                F.count(F.lit(1)).alias("n_rows"),
                (F.max("_delay") / 3600).alias("max_delay_hours"),
                F.count_if(F.col("_delay") < 0).alias("n_early")))
    return agg.where(F.col("n_late") > 0)


def station_volume(raw_readings: DataFrame) -> DataFrame:
    """Rows, share, distinct time stamps, exact re-sends and time span per station.

    Exact re-sends are found by first collapsing identical rows (a hash
    aggregate keyed by the full row, which includes the time stamp and so
    spreads the hot station), then summing per station. The total row count
    is a one-row aggregate, attached as a scalar.
    """
    cols = raw_readings.columns
    distinct_rows = raw_readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    total = raw_readings.count()
    per_key = (distinct_rows.groupBy("st_id", "reading_ts")
               .agg(F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct")))
    out = per_key.groupBy("st_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.count("reading_ts").alias("n_keys"),
        (F.sum("_rows") - F.sum("_distinct")).alias("n_resent"),
        F.min("reading_ts").alias("first_ts"), F.max("reading_ts").alias("last_ts"))
    return out.select("st_id", "n_rows",
                      (F.col("n_rows") / F.lit(total if total else None)).alias("share"),
                      "n_keys", "n_resent", "first_ts", "last_ts")


def stations_reporting(readings: DataFrame) -> DataFrame:
    """Distinct reporting stations and readings per day, both exact.

    Readings are first counted per (day, station), partially in each task, so
    only one small row per pair is shuffled.
    """
    per_station = readings.groupBy(F.to_date("reading_ts").alias("reading_date"), "st_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_station.groupBy("reading_date").agg(
        F.count("st_id").alias("n_stations_approx"), F.sum("_n").alias("n_readings"))


def zone_quantiles(readings: DataFrame, current: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, p90 and p99 of hourly temperature per zone and month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group with
    rank error at most n/accuracy (0.1 % by default, ten times inside a 1 %
    rank bound), so a zone holding a third of the readings is summarised
    map-side instead of being sorted in one task.
    """
    zones = current.select(F.col("station_id").alias("_sid"), "zone_geo")
    df = lookup_join(readings.where(F.col("temp_c").isNotNull()), zones,
                     F.col("st_id") == F.col("_sid"), "left")
    q = F.percentile_approx("temp_c", [0.5, 0.9, 0.99], accuracy)
    agg = (df.groupBy("zone_geo", F.year("reading_ts").alias("annee"),
                      F.month("reading_ts").alias("mois"))
           .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q")))
    return agg.select("zone_geo", "annee", "mois", "n_values",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def sample(readings: DataFrame, n: int = 10000, seed: int = 42, slack: float = 10.0) -> DataFrame:
    """Exactly ``min(n, N)`` distinct readings, uniformly, repeatable by seed.

    Each row gets a pseudo-random key in [0, 1) from a hash of its natural
    key and the seed, so the draw does not depend on partitioning. Rows whose
    key falls under a threshold sized to keep a little more than ``n`` rows
    are kept by a plain filter (no shuffle); only those candidates are sorted
    to keep the ``n`` smallest keys. Should too few pass, the threshold is
    raised and the filter repeated. The limit is the operator's purpose.
    """
    bits = (1 << 53) - 1
    key = F.xxhash64(F.lit(seed), F.col("st_id"), F.col("reading_ts")).bitwiseAND(F.lit(bits))
    keyed = readings.withColumn("_k", key.cast("double") / float(bits + 1))
    total = readings.count()
    cols = ["st_id", "reading_ts", "temp_c", "hum_pct", "wind_speed"]
    if total <= n:
        return keyed.select(*cols)
    p = min(1.0, (n + slack * n ** 0.5 + 100) / total)
    while p < 1.0 and keyed.where(F.col("_k") < p).count() < n:
        p = min(1.0, p * 2)
    candidates = keyed.where(F.col("_k") < p) if p < 1.0 else keyed
    return candidates.orderBy("_k", "st_id", "reading_ts").limit(n).select(*cols)


def heat_alerts(readings: DataFrame, threshold: float = 40, extreme: float = 45) -> DataFrame:
    """One alert per station-day with a reading above ``threshold``."""
    hot = readings.where(F.col("temp_c") > threshold)
    agg = (hot.groupBy("st_id", F.to_date("reading_ts").alias("reading_date"))
           .agg(F.min("reading_ts").alias("first_ts"), F.max("temp_c").alias("peak_temp")))
    return agg.withColumn("extreme", F.col("peak_temp") > extreme)


def latest_per_station(readings: DataFrame) -> DataFrame:
    """The most recent reading of every station (``max_by`` aggregates partially)."""
    payload = F.struct("temp_c", "hum_pct", "wind_speed", "received_at")
    agg = readings.groupBy("st_id").agg(F.max("reading_ts").alias("reading_ts"),
                                        F.max_by(payload, "reading_ts").alias("_p"))
    return agg.select("st_id", "reading_ts", "_p.temp_c", "_p.hum_pct", "_p.wind_speed",
                      "_p.received_at")


def reconcile_with_observations(rollup: DataFrame, days: DataFrame,
                                tolerance: float = 3) -> DataFrame:
    """Sensor daily maximum against the submitted station-day maximum."""
    obs = days.select(F.col("station_id").alias("_sid"), F.col("obs_date").alias("_d"),
                      F.col("temperature_max").alias("temp_max_obs"))
    df = rollup.select("st_id", "reading_date", F.col("temp_max").alias("temp_max_feed")).join(
        obs, (F.col("st_id") == F.col("_sid")) & (F.col("reading_date") == F.col("_d")), "inner")
    diff = F.col("temp_max_feed") - F.col("temp_max_obs")
    return df.select(F.col("st_id").alias("station_id"), F.col("reading_date").alias("obs_date"),
                     "temp_max_feed", "temp_max_obs", diff.alias("diff"),
                     (F.abs(diff) > tolerance).alias("mismatch"))
