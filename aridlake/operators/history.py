"""The history of station attributes, and station-days under the attributes of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridlake.operators.ingest import STATION_ATTRIBUTES, clean_stations


def station_history(registry: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per period during which a station's attributes stayed the same.

    A version opens a period if any cleaned attribute differs from the version before,
    NULL being equal to NULL, so returning to earlier values opens a new one. Periods
    join without gaps; the last is current and has no end. A window holds the versions
    of one station, which are few.
    """
    versions = clean_stations(registry.where("station_id is not null").dropDuplicates(["station_id", "updated_at"]), zones)
    w = Window.partitionBy("station_id").orderBy("updated_at")
    own = F.struct(*STATION_ATTRIBUTES)
    opens = versions.withColumn("_before", F.lag(own).over(w)).where(
        F.col("_before").isNull() | ~own.eqNullSafe(F.col("_before")))
    return opens.withColumn("valid_to", F.lead("updated_at").over(w)).select(
        "station_id", F.col("updated_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        *STATION_ATTRIBUTES)


def with_attributes_of_the_day(days: DataFrame, history: DataFrame, attributes: list[str]) -> DataFrame:
    """Add the ``attributes`` that each station had at the end of ``obs_date``.

    Days before a station's first version take its first attributes; days of a station
    without history keep NULL.
    """
    w = Window.partitionBy("station_id").orderBy("valid_from")
    # The first period reaches back without limit; a period ends on the day of the next change.
    periods = history.withColumn("_from", F.when(F.lag("valid_from").over(w).isNotNull(), F.to_date("valid_from"))).select(
        F.col("station_id").alias("_station"), "_from", F.to_date("valid_to").alias("_to"), *attributes)
    day = F.col("obs_date")
    on = ((F.col("station_id") == F.col("_station")) & (F.col("_from").isNull() | (day >= F.col("_from")))
          & (F.col("_to").isNull() | (day < F.col("_to"))))
    return days.join(periods, on, "left").drop("_station", "_from", "_to")
