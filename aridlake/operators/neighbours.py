"""What stations show together with those around them: failing sensors and regional heat.

Stations are compared over a grid of cells, so that no step pairs all stations
with each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aridlake.operators.graphs import connected, saved

EARTH_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    up, across = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(
        up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across)))


def _cell(degrees: str, size: float) -> Column:
    return F.floor(F.col(degrees) / size)


def _around(column: str, reach: int) -> Column:
    return F.explode(F.sequence(F.col(column) - reach, F.col(column) + reach))


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other stations of each: ``station_id``, ``neighbour_id``.

    ``stations`` has one row per ``station_id`` with ``latitude`` and
    ``longitude``; those without either take no part. Ties go to the lower id.

    A station looks into the cells around its own. It is done once ``k`` others are
    nearer than anything beyond these cells can be; the others go on with
    cells four times as wide. So dense areas are settled in small cells.
    """
    places = stations.where("latitude is not null and longitude is not null").select(
        "station_id", "latitude", "longitude").transform(saved)
    size = 16 / 2 ** math.ceil(math.log2(max(2, places.count())))
    open_places, found = places, None
    while not open_places.isEmpty():
        everywhere = size >= 180
        others = places.select(F.col("station_id").alias("neighbour_id"), F.col("latitude").alias("_lat"),
                               F.col("longitude").alias("_lon"), _cell("latitude", size).alias("_row"),
                               _cell("longitude", size).alias("_column"))
        looking = open_places.withColumns({"_y": _cell("latitude", size), "_x": _cell("longitude", size)}).select(
            "station_id", "latitude", "longitude", "_x", _around("_y", 1).alias("_row")).withColumn("_column", _around("_x", 1))
        km = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
        near = looking.join(others, ["_row", "_column"]).where("station_id != neighbour_id").withColumn("_km", km)
        if not everywhere:
            # The nearest point that a different column of cells can hold; a different row is farther.
            beyond = EARTH_KM * F.asin(F.sin(F.lit(math.radians(min(size, 90)))) * F.cos(F.radians("latitude")))
            near = near.where(F.col("_km") < beyond)
        rank = F.row_number().over(Window.partitionBy("station_id").orderBy("_km", "neighbour_id"))
        best = near.withColumn("_rank", rank).where(F.col("_rank") <= k)
        best = best.withColumn("_found", F.count(F.lit(1)).over(Window.partitionBy("station_id")))
        done = best.where(F.lit(everywhere) | (F.col("_found") == k)).select("station_id", "neighbour_id").transform(saved)
        found = done if found is None else found.unionByName(done)
        if everywhere:
            break
        open_places = open_places.join(done.select("station_id").distinct(), "station_id", "left_anti").transform(saved)
        size *= 4
    return places.select("station_id", F.col("station_id").alias("neighbour_id")).limit(0) if found is None else found


def hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Mean temperature per station and clock hour: ``station_id``, ``hour``, ``temp``."""
    return readings.where("temp_c is not null").groupBy(
        F.col("st_id").alias("station_id"), F.date_trunc("hour", "reading_ts").alias("hour")).agg(F.avg("temp_c").alias("temp"))


def sensor_drift(hours: DataFrame, neighbours: DataFrame, min_days: int = 30) -> DataFrame:
    """When each station's temperatures shifted most against its neighbours'.

    ``hours`` comes from :func:`hourly_temperatures`, ``neighbours`` from
    :func:`nearest_stations`. A date's offset is the median difference to the neighbours over
    its hours, less what each pair differs by on average, so a constant error of a sensor does not count.
    The dates are split where two constant levels fit the offsets best,
    with ``min_days`` dates or more on both sides. Returns ``station_id``, ``n_days``,
    ``shift_date`` (first date of the later part) and ``shift`` (its mean offset minus the earlier one).

    One shuffle by station serves all steps after the join; a station has five
    rows an hour at most, however often it reports.
    """
    theirs = hours.select(F.col("station_id").alias("neighbour_id"), "hour", F.col("temp").alias("_theirs"))
    shared = hours.join(neighbours, "station_id").join(theirs, ["neighbour_id", "hour"]).select(
        "station_id", "neighbour_id", F.to_date("hour").alias("_date"), (F.col("temp") - F.col("_theirs")).alias("_apart"))
    pair = Window.partitionBy("station_id", "neighbour_id")
    offsets = shared.repartition("station_id").withColumn("_apart", F.col("_apart") - F.avg("_apart").over(pair)).groupBy(
        "station_id", "_date").agg(F.median("_apart").alias("_offset"))

    whole = Window.partitionBy("station_id")
    earlier = whole.orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    centred = offsets.withColumns({"_n": F.count(F.lit(1)).over(whole), "_offset": F.col("_offset") - F.avg("_offset").over(whole)})
    # The offsets of all dates add up to 0, so the sum of the later part is that of the earlier part, negated.
    split = centred.withColumns({"_before": F.count(F.lit(1)).over(earlier), "_sum": F.sum("_offset").over(earlier)}).where(
        (F.col("_before") >= min_days) & (F.col("_n") - F.col("_before") >= min_days))
    parts = 1 / F.col("_before") + 1 / (F.col("_n") - F.col("_before"))
    explained = F.round(F.col("_sum") * F.col("_sum") * parts, 9)
    return split.groupBy("station_id").agg(F.min(F.struct(
        (-explained).alias("order"), F.col("_date").alias("date"), "_n", (-F.col("_sum") * parts).alias("shift"))).alias("s")).select(
        "station_id", F.col("s._n").cast("int").alias("n_days"), F.col("s.date").alias("shift_date"), "s.shift")


def regional_heat_events(alerts: DataFrame, stations: DataFrame, max_km: float = 100) -> DataFrame:
    """Hot station-days joined into events that move from station to station.

    ``alerts`` has one row per hot ``st_id`` and ``reading_date`` with its
    ``peak_temp``; ``stations`` adds coordinates and zone, and stations without coordinates take no part.
    Two hot station-days belong together if they are at most a day and ``max_km``
    apart, or linked by a chain of such steps.

    Stations in one cell are always near enough, so cells are linked instead of
    stations: first by one station of each, and station by station only between
    cells that are still in different events. Cells are half as wide as
    ``max_km``; up to 48 degrees of latitude, three cells reach that far.
    """
    size = math.degrees(max_km / EARTH_KM) / 2
    spots = stations.where("latitude is not null and longitude is not null").select(
        F.col("station_id").alias("st_id"), "latitude", "longitude", "zone_geo")
    hot = alerts.join(spots, "st_id").select(
        "st_id", "reading_date", "peak_temp", "latitude", "longitude", "zone_geo", F.unix_date("reading_date").cast("long").alias("_day"),
        _cell("latitude", size).alias("_row"), _cell("longitude", size).alias("_column"))
    cell = F.struct("_day", "_row", "_column")
    hot = hot.withColumn("node", cell).transform(saved)

    groups = hot.groupBy("node", "_day", "_row", "_column").agg(F.min(F.struct("st_id", "latitude", "longitude")).alias("_one"))
    reached = groups.select("node", "_one", "_row", "_column", _around("_day", 1).alias("_d")).select(
        "node", "_one", "_d", "_column", _around("_row", 3).alias("_r")).select(
        "node", "_one", "_d", "_r", _around("_column", 3).alias("_c"))
    other = groups.select(F.col("node").alias("other"), F.col("_one").alias("_two"), F.col("_day").alias("_d"),
                          F.col("_row").alias("_r"), F.col("_column").alias("_c"))
    near = reached.join(other, ["_d", "_r", "_c"]).where("node < other").withColumn("_linked", (
        (F.col("node._row") == F.col("other._row")) & (F.col("node._column") == F.col("other._column")))
        | (distance_km(*[F.col(f"{s}.{c}") for s in ("_one", "_two") for c in ("latitude", "longitude")]) <= max_km)).select(
        "node", "other", "_linked").transform(saved)
    links = near.where("_linked").select("node", "other")
    roots = connected(groups.select("node"), links)

    apart = near.where("not _linked").join(roots, "node").join(
        roots.select(F.col("node").alias("other"), F.col("root").alias("_root")), "other").where("root != _root")
    place = ["latitude", "longitude"]
    mine = hot.select("node", *place)
    theirs = hot.select(F.col("node").alias("other"), *[F.col(c).alias(f"_{c}") for c in place])
    close = apart.select("node", "other").join(mine, "node").join(theirs, "other").where(
        distance_km(*map(F.col, [*place, "_latitude", "_longitude"])) <= max_km).select("node", "other").distinct()
    events = connected(groups.select("node"), links.unionByName(close))

    # The first station is the lowest one that is hot on the first date.
    return hot.join(events, "node").groupBy("root", "st_id").agg(
        F.min("reading_date").alias("_first"), F.max("reading_date").alias("_last"), F.count(F.lit(1)).alias("_days"),
        F.max("peak_temp").alias("_peak"), F.first("zone_geo").alias("zone_geo")).groupBy("root").agg(
        F.min(F.struct("_first", "st_id")).alias("f"), F.max("_last").alias("end_date"), F.count(F.lit(1)).alias("n_stations"),
        F.count_distinct("zone_geo").alias("n_zones"), F.sum("_days").alias("n_station_days"), F.max("_peak").alias("peak_temp")).select(
        F.col("f._first").alias("start_date"), F.col("f.st_id").alias("first_station_id"), "end_date", "n_stations", "n_zones",
        "n_station_days", "peak_temp")
