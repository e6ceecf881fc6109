"""Station history, completed station-days and the temperature forecast."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from aridlake.functions.text import strip_accents
from aridlake.operators.dimensions import region_ids
from aridlake.operators.forecast import temperature_forecast
from aridlake.operators.history import station_history, with_attributes_of_the_day
from aridlake.operators.readings import backfill_station_days
from aridlake.operators.timeseries import dry_streak_column
from aridlake.plans import jobs
from aridlake.schemas import STATION_REGISTRY


def _registry(spark, versions):
    """Versions of stations given as (station, day of May, zone)."""
    row = lambda s, day, zone: (s, "STN", "n", None, zone, 100, "digital ", 30.0, -5.0, None, True, dt.datetime(2024, 5, day))
    return spark.createDataFrame([row(*v) for v in versions], STATION_REGISTRY)


def test_history_opens_a_period_at_every_real_change(spark):
    zones = spark.createDataFrame([(1, "Haouz"), (2, "Gharb")], "id_region int, zone_geo string")
    versions = [(1, 1, "Haouz"), (1, 3, "haouz "), (1, 5, "Gharb"), (1, 7, None), (1, 9, None), (1, 11, "HAOUZ"), (2, 4, "x y")]
    history = station_history(_registry(spark, versions + versions[:3]).repartition(3), zones)
    day = lambda n: dt.datetime(2024, 5, n)
    assert sorted(history.select("station_id", "valid_from", "valid_to", "is_current", "zone_geo").collect()) == [
        (1, day(1), day(5), False, "Haouz"), (1, day(5), day(7), False, "Gharb"), (1, day(7), day(11), False, None),
        (1, day(11), None, True, "Haouz"), (2, day(4), None, True, "x-y")]
    days = spark.createDataFrame([(s, dt.date(2024, m, d)) for s, m, d in [
        (1, 4, 1), (1, 5, 4), (1, 5, 5), (1, 5, 8), (1, 6, 1), (3, 5, 5)]], "station_id bigint, obs_date date")
    found = with_attributes_of_the_day(days, history, ["zone_geo"]).orderBy("station_id", "obs_date").collect()
    assert [r.zone_geo for r in found] == ["Haouz", "Haouz", "Gharb", None, "Haouz", None]


def test_a_day_known_from_the_sensors_continues_a_dry_run(spark):
    day = lambda n: dt.date(2024, 5, n)
    days = spark.createDataFrame(
        [(1, day(1), None, None, None, 40.0, 0.0, None), (1, day(3), None, 5.0, None, None, 0.0, 2.0)],
        "station_id bigint, obs_date date, temperature_max double, temperature_min double, temperature_moy double, "
        "humidite_moyenne double, precipitations_jour double, wind_speed_max double")
    rollup = spark.createDataFrame([(1, day(n), 30.0, 10.0, 20.0, 50.0, 9.0) for n in (1, 2, 3)],
                                   "st_id bigint, reading_date date, temp_max double, temp_min double, temp_mean double, "
                                   "hum_mean double, wind_max double")
    rain = spark.createDataFrame([(1, day(2), 0.0), (1, day(3), 7.0), (1, day(4), 0.0)],
                                 "station_code bigint, notif_date date, precip_mm double")
    got = dry_streak_column(backfill_station_days(days, rollup, rain)).drop("_day").orderBy("obs_date").collect()
    assert [tuple(r)[2:] for r in got] == [
        (True, 30.0, 10.0, 20.0, 40.0, 0.0, 9.0, 1), (False, 30.0, 10.0, 20.0, 50.0, 0.0, 9.0, 2),
        (True, None, 5.0, None, 50.0, 0.0, 2.0, 3)]


def test_forecast_beats_expecting_the_same_again(spark, sf001):
    rows = jobs.temperature_forecast(spark, sf001, dt.date(2025, 2, 1)).collect()
    known = [r for r in rows if r.actual is not None]
    assert len(known) > 100 and all(-50 <= r.forecast <= 60 for r in rows)
    error = lambda guess: np.mean([abs(guess(r) - r.actual) for r in known])
    assert error(lambda r: r.forecast) < 0.95 * error(lambda r: r.temperature_max)


def test_forecast_ignores_later_days(spark):
    dice, start = np.random.default_rng(4), dt.date(2023, 1, 1)
    rows = [(s, start + dt.timedelta(days=d), round(20 + 10 * math.sin(d / 58) + float(dice.normal()), 1))
            for s in range(3) for d in range(500) if d % 11]
    days = spark.createDataFrame(rows, "station_id bigint, obs_date date, temperature_max double")
    split, last = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    changed = days.withColumn("temperature_max", F.when(F.col("obs_date") > F.lit(last), -40.0).otherwise(F.col("temperature_max")))
    known = lambda df: {(r.station_id, r.obs_date): r.forecast for r in temperature_forecast(df, split).where(
        F.col("obs_date") <= F.lit(last)).collect()}
    assert known(days) == known(changed.repartition(5)) and len(known(days)) > 50
    alone = temperature_forecast(days, start).where("forecast != temperature_max")
    assert alone.count() == temperature_forecast(days.limit(0), split).count() == 0


def test_accents_of_all_scripts_are_dropped(spark):
    words = {"Saïss": "Saiss", "Saïss": "Saiss", "й": "и", "آ": "ا", "ǖ": "u", "Ø": "Ø", "한": "한"}
    df = spark.createDataFrame([(w,) for w in words], "w string")
    assert {r.w: r.plain for r in df.select("w", strip_accents(F.col("w")).alias("plain")).collect()} == words


def test_a_repeated_zone_name_gives_each_station_one_region(spark):
    zones = spark.createDataFrame([(3, "Haouz"), (2, "Haouz"), (4, "Gharb")], "id_region int, zone_geo string")
    stations = spark.createDataFrame([(1, "Haouz"), (2, None)], "station_id bigint, zone_geo string")
    assert sorted(region_ids(stations, zones).collect()) == [(1, 2), (2, 1)]
