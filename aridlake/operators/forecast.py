"""Forecast of the maximum temperature a week ahead by linear regression.

The executors add up products of the features; the driver solves the small system
of equations that these sums make. Features are whole numbers, so that the sums are
exact and every run gives the same forecasts.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aridlake.functions import numeric as N
from aridlake.operators.timeseries import with_day_number

AHEAD = 7
YEAR = 365.25
SCALE = 100
"""Temperatures are in hundredths of a degree, waves of the year in hundredths of their height."""

RIDGE = 1e4
"""Pull of every coefficient towards 0, which is to expect today's temperature again."""


def _mean_of(days: int) -> Column:
    """Mean of the station's last ``days`` calendar days, today included, in whole hundredths."""
    w = Window.partitionBy("station_id").orderBy("_day").rangeBetween(1 - days, 0)
    return F.round(F.sum("_t").over(w) / F.count("_t").over(w)).cast("long")


def with_features(days: DataFrame) -> DataFrame:
    """Station-days with a temperature, and ``_x``: what is known on the day about the week ahead.

    These are the distances of the last days' means from today's temperature, today's
    own, and the season of the target day. No feature looks at a later day.
    """
    df = with_day_number(days.where("temperature_max is not null")).withColumn("_t", N.hundredths(F.col("temperature_max")))
    angle = (F.col("_day") + AHEAD) * (2 * math.pi / YEAR)
    waves = [F.round(f(angle * k) * SCALE).cast("long") for k in (1, 2) for f in (F.sin, F.cos)]
    means = [_mean_of(n) - F.col("_t") for n in (3, 7, 30)]
    return df.withColumn("_x", F.array(F.lit(SCALE).cast("long"), F.col("_t"), *means, *waves))


def fit(pairs: DataFrame) -> np.ndarray:
    """Coefficients that predict ``_y`` from ``_x`` with the least squared error."""
    first = pairs.select(F.size("_x")).first()
    if first is None:
        return np.zeros(0)
    k = first[0]
    products = [(i, j) for i in range(k) for j in range(i, k)]
    sums = pairs.agg(*[F.sum((F.col("_x")[i] * F.col("_x")[j]).cast("decimal(38,0)")) for i, j in products],
                     *[F.sum((F.col("_x")[i] * F.col("_y")).cast("decimal(38,0)")) for i in range(k)]).first()
    left = np.zeros((k, k))
    for (i, j), total in zip(products, sums, strict=False):
        left[i, j] = left[j, i] = float(total)
    return np.linalg.solve(left + RIDGE * np.eye(k), np.array([float(s) for s in sums[len(products):]]))


def temperature_forecast(days: DataFrame, split: dt.date) -> DataFrame:
    """Forecast ``temperature_max`` seven days ahead for every station-day from ``split`` on.

    The model learns the change over a week from pairs of days that both lie before
    ``split``; without any, it expects no change. Returns the day's temperature, the
    ``forecast`` for ``target_date`` and, where known, what it ``actual``ly became.
    """
    df = with_features(days)
    w = Window.partitionBy("station_id").orderBy("_day").rangeBetween(AHEAD, AHEAD)
    df = df.withColumn("_later", F.first("_t").over(w))
    early = F.lit(split) - F.make_interval(days=F.lit(AHEAD))
    weights = fit(df.where((F.col("obs_date") < early) & F.col("_later").isNotNull()).withColumn(
        "_y", F.col("_later") - F.col("_t")).select("_x", "_y"))
    change = F.lit(0.0)
    for i, weight in enumerate(weights):
        change = change + F.col("_x")[i] * float(weight)
    forecast = F.round((F.col("_t") + change) / SCALE, 2)
    return df.where(F.col("obs_date") >= F.lit(split)).select(
        "station_id", "obs_date", F.date_add("obs_date", AHEAD).alias("target_date"), "temperature_max",
        F.greatest(F.lit(-50.0), F.least(F.lit(60.0), forecast)).alias("forecast"),
        (F.col("_later") / SCALE).alias("actual"))
