"""Daily summaries of the readings per zone, from which any period is answered.

A summary holds counts, the highest temperature and two mergeable sketches: one of the
stations (HyperLogLog) and one of the temperatures (KLL quantiles). Merging those of a
period costs a few kilobytes a day, however many readings the days had.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridlake.operators.ingest import readings_ingest, station_registry_upsert
from aridlake.operators.joins import lookup_join
from aridlake.sources.feeds import ARRIVAL, Feeds
from aridlake.sources.table_set import TableSet

TABLE, MONTH = "zone_day_summaries", ["annee", "mois"]
STATION_BITS = 14
"""Binary logarithm of the station sketch's size: a standard error of 0.8 %, and exact for small counts."""

QUANTILE_SIZE = 1600
"""Size of the temperature sketch: ranks are off by 0.2 % of the readings at most, with 99 % confidence."""

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarise(readings: DataFrame, current: DataFrame) -> DataFrame:
    """One summary per zone and date of clean readings; stations without a zone form a group of their own."""
    zones = current.select(F.col("station_id").alias("_station"), "zone_geo")
    zoned = lookup_join(readings, zones, readings["st_id"] == F.col("_station"), "left")
    date = F.to_date("reading_ts").alias("reading_date")
    return zoned.groupBy("zone_geo", date).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count("temp_c").alias("n_temp"), F.max("temp_c").alias("temp_max"),
        F.hll_sketch_agg("st_id", STATION_BITS).alias("stations"),
        F.kll_sketch_agg_double("temp_c", QUANTILE_SIZE).alias("temperatures"))


def renew_summaries(tables: TableSet, feeds: Feeds) -> set[dt.date]:
    """Bring the stored summaries up to date with ``feeds``; returns the dates that were summarised.

    These are the dates of readings that arrived since the last run, and all dates of
    stations that have a new version, whose zone may be another. Other summaries stay.
    """
    change = tables.change()
    marks = {name: dt.datetime.fromisoformat(mark) for name, mark in change.before["notes"].items()}
    late = Feeds(feeds.spark, feeds.base, feeds.until, marks)
    moved = late.registry.select(F.col("station_id").alias("st_id")).distinct()
    dates = late.readings.select(F.to_date("reading_ts").alias("d"))
    if marks:
        dates = dates.unionByName(feeds.readings.join(moved, "st_id", "left_semi").select(F.to_date("reading_ts").alias("d")))
    touched = {r.d for r in dates.where("d is not null").distinct().collect()}
    if touched or change.read(TABLE) is None:
        days = F.to_date("reading_ts").isin(sorted(touched)) if marks else F.lit(True)
        clean = readings_ingest(feeds.readings.where(days), feeds.registry, with_source=False).clean
        fresh = summarise(clean, station_registry_upsert(feeds.registry, feeds.zones)).withColumns(
            {"annee": F.year("reading_date"), "mois": F.month("reading_date")})
        stored = change.read(TABLE)
        if stored is not None:
            months = sorted({d.year * 100 + d.month for d in touched})
            fresh = fresh.unionByName(stored.where((F.col("annee") * 100 + F.col("mois")).isin(months)
                                                   & ~F.col("reading_date").isin(sorted(touched))))
        change.replace_partitions(TABLE, fresh.repartition(*MONTH), MONTH)
    latest = {name: df.agg(F.max(ARRIVAL[name])).first()[0] for name, df in [
        ("hourly_readings", feeds.readings), ("station_registry", feeds.registry)]}
    change.commit({name: mark.isoformat() for name, mark in latest.items() if mark})
    return touched


def rolling_summaries(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For every zone and date, what the readings of the last ``days`` calendar dates say.

    Counts and the highest temperature are exact, the number of stations and the
    temperature quantiles are estimates. A window holds the dates of one zone.
    """
    w = Window.partitionBy("zone_geo").orderBy(F.unix_date("reading_date")).rangeBetween(1 - days, 0)
    merged = summaries.select(
        "zone_geo", F.col("reading_date").alias("period_end"), F.sum("n_readings").over(w).alias("n_readings"),
        F.sum("n_temp").over(w).alias("n_temp"), F.hll_union_agg("stations").over(w).alias("stations"),
        F.max("temp_max").over(w).alias("temp_max"),
        F.kll_merge_agg_double("temperatures", QUANTILE_SIZE).over(w).alias("temperatures"))
    return merged.select(
        "zone_geo", "period_end", "n_readings", "n_temp", F.hll_sketch_estimate("stations").alias("n_stations"), "temp_max",
        *[F.when(F.col("n_temp") > 0, F.kll_sketch_get_quantile_double("temperatures", F.lit(q))).alias(name)
          for name, q in QUANTILES.items()])
