"""Per-station daily series: rolling deficit, dry streaks, episodes, trends.

All windows are partitioned by station and ordered by the day number
(``unix_date``), with *range* frames so that missing dates count as gaps,
never as neighbours. A station has one row per observed day, so a window
partition is bounded by the length of the record, not by feed volume.
Windows that share a partitioning and order run after one shuffle and sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridlake.functions import numeric as N


def _by_station(station_col: str = "station_id"):
    return Window.partitionBy(station_col).orderBy("_day")


def with_day_number(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    return df.withColumn("_day", F.unix_date(F.col(date_col)))


def idhc_30day_column(df: DataFrame, days: int = 30) -> DataFrame:
    """Add ``idhc_30j`` (decimal(8,2)) and ``n_days`` to a station-day table.

    idhc_30j = sum of (et0_mm - precipitations_jour) over the station's days
    dated obs_date - (days-1) to obs_date; days with a NULL term and missing
    dates contribute nothing. Floored at 0; NULL when no day contributes.
    Computed in exact integer hundredths.
    """
    w = _by_station().rangeBetween(-(days - 1), 0)
    deficit = N.hundredths(F.col("et0_mm")) - N.hundredths(F.col("precipitations_jour"))
    df = with_day_number(df) if "_day" not in df.columns else df
    df = df.withColumn("_deficit", deficit)
    total = F.sum("_deficit").over(w)
    n = F.count("_deficit").over(w)
    return (df.withColumn("_idhc_sum", total).withColumn("n_days", n.cast("int"))
            .withColumn("idhc_raw_h", F.when(F.col("n_days") > 0, F.col("_idhc_sum")))
            .withColumn("idhc_30j", N.units_to_decimal(
                N.clamp(F.col("idhc_raw_h"), 0, None), 2, 8))
            .drop("_deficit", "_idhc_sum"))


def dry_streak_column(df: DataFrame) -> DataFrame:
    """Add ``jours_sans_pluie``: consecutive rainless days ending on each day.

    0 on a wet day, NULL when rain is NULL, else the length of the run of
    consecutive calendar dates with rain = 0 ending here. A run starts at a
    dry day whose previous row is not the dry day before; the current run's
    start is the running maximum of run starts.
    """
    df = with_day_number(df) if "_day" not in df.columns else df
    w = _by_station()
    rain = F.col("precipitations_jour")
    dry = F.coalesce(rain == 0, F.lit(False))
    df = df.withColumn("_dry", dry)
    prev_day = F.lag("_day").over(w)
    prev_dry = F.lag("_dry").over(w)
    continues = F.coalesce(prev_dry & (prev_day == F.col("_day") - 1), F.lit(False))
    df = df.withColumn("_start", F.when(F.col("_dry") & ~continues, F.col("_day")))
    run_start = F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    streak = (F.when(rain.isNull(), F.lit(None).cast("int"))
              .when(rain > 0, F.lit(0))
              .otherwise((F.col("_day") - run_start + 1).cast("int")))
    return df.withColumn("jours_sans_pluie", streak).drop("_dry", "_start")


def episodes(df: DataFrame, predicate, min_days: int, aggs: dict,
             station_col: str = "station_id", date_col: str = "obs_date") -> DataFrame:
    """Maximal runs of consecutive calendar dates on which ``predicate`` holds.

    Classic gaps-and-islands: among qualifying days, ``day - row_number`` is
    constant exactly within a run of consecutive dates. The island key is
    computed under a window partitioned by station, and the aggregation by
    (station, island) reuses that partitioning without a second shuffle.
    Runs shorter than ``min_days`` are dropped.
    """
    hits = df.where(predicate).withColumn("_day", F.unix_date(F.col(date_col)))
    w = Window.partitionBy(station_col).orderBy("_day")
    hits = hits.withColumn("_island", F.col("_day") - F.row_number().over(w))
    out = hits.groupBy(station_col, "_island").agg(
        F.min(date_col).alias("start_date"), F.max(date_col).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        *[expr.alias(name) for name, expr in aggs.items()])
    return out.where(F.col("n_days") >= min_days).drop("_island")


def first_alerts(episodes: DataFrame, alerts: DataFrame, lookback: int) -> DataFrame:
    """Add the first alert of each episode and how many days ahead it came.

    ``alerts`` has ``station_id``, ``alert_type`` and ``alert_at``. Those of an
    episode are notified on a date from ``lookback`` days before its start to its
    end. Both sides meet by station and date, so a station with a great many
    alerts is first reduced to one row per date and type.
    """
    daily = alerts.groupBy("station_id", F.to_date("alert_at").alias("_day"), "alert_type").agg(
        F.min("alert_at").alias("alert_at"))
    key = ["kind", "station_id", "start_date", "end_date"]
    days = episodes.select(*key, F.explode(F.sequence(F.date_sub("start_date", lookback), "end_date")).alias("_day"))
    found = days.join(daily, ["station_id", "_day"], "left").groupBy(*key).agg(
        F.min(F.when(F.col("alert_at").isNotNull(), F.struct("alert_at", "alert_type"))).alias("_first"))
    at = F.col("_first.alert_at")
    return found.select(*key, at.alias("first_alert_at"), F.col("_first.alert_type").alias("alert_type"),
                        F.datediff("start_date", F.to_date(at)).alias("lead_days"))


def replace_outliers(kept: DataFrame, lo: float = -50, hi: float = 60, days: int = 7) -> DataFrame:
    """Replace out-of-range maximum temperatures by the prior ``days``-day mean.

    The mean covers the station's in-range raw values on dates obs_date - days
    to obs_date - 1, rounded half away from zero to one decimal; NULL when
    there is none.
    """
    df = with_day_number(kept)
    raw = F.col("temperature_max")
    valid_h = F.when(raw.between(lo, hi), N.hundredths(raw))
    w = _by_station().rangeBetween(-days, -1)
    df = df.withColumn("_vh", valid_h)
    mean = N.mean_rounded(F.sum("_vh").over(w), F.count("_vh").over(w), 2, 1, 5)
    outlier = raw.isNotNull() & ~raw.between(lo, hi)
    return df.select(
        "station_id", "obs_date", raw.alias("temperature_max_raw"),
        F.when(outlier, mean.cast("decimal(5,2)"))
        .otherwise(N.to_decimal(raw, 5, 2)).alias("temperature_max"),
        outlier.alias("replaced"))


def risk_trend(facts: DataFrame, days: int = 7) -> DataFrame:
    """Moving mean of the risk score over ``days`` dates and its change from a week before.

    score_7d covers obs_date - (days-1) .. obs_date; the previous value covers
    the window ending ``days`` dates earlier (both by calendar date, so a
    missing day simply contributes nothing).
    """
    df = with_day_number(facts)
    s = F.col("score_risque").cast("double")
    w_now = _by_station().rangeBetween(-(days - 1), 0)
    w_prev = _by_station().rangeBetween(-(2 * days - 1), -days)
    sum_now, n_now = F.sum(s).over(w_now), F.count(s).over(w_now)
    sum_prev, n_prev = F.sum(s).over(w_prev), F.count(s).over(w_prev)
    df = df.select("station_id", "obs_date",
                   F.when(n_now > 0, sum_now / n_now).alias("score_7d"),
                   n_now.cast("int").alias("n_7d"),
                   F.when(n_prev > 0, sum_prev / n_prev).alias("_prev"))
    return df.select("station_id", "obs_date", "score_7d", "n_7d",
                     (F.col("score_7d") - F.col("_prev")).alias("change_7d"))


def data_gaps(days: DataFrame) -> DataFrame:
    """Runs of missing days between a station's consecutive observed days.

    One row per gap inside the station's reporting span: the first and last
    missing date and their count. ``lag`` runs under the per-station window
    over station-days, so no gap rows are generated, only measured.
    """
    df = with_day_number(days.select("station_id", "obs_date"))
    prev = F.lag("obs_date").over(_by_station())
    df = df.withColumn("_prev", prev)
    gap = F.datediff(F.col("obs_date"), F.col("_prev")) - 1
    return (df.where(gap > 0)
            .select("station_id", F.date_add("_prev", 1).alias("gap_start"),
                    F.date_sub("obs_date", 1).alias("gap_end"), gap.cast("int").alias("n_missing_days")))
