"""Dimension tables of the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aridlake.functions import calendar as C
from aridlake.functions import numeric as N
from aridlake.functions import text as X
from aridlake.operators.ingest import Ingested
from aridlake.operators.joins import lookup_join
from aridlake.operators.ranking import number_within
from aridlake.schemas import CALENDAR_COLUMNS, REGION_COLUMNS, STATION_COLUMNS


def calendar_dimension(spark: SparkSession, start: dt.date | None, end: dt.date | None,
                       origin: dt.date | None = None) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive, ids in date order.

    ``origin``, by default the start, has id 1. A calendar that is extended keeps its
    origin, so that stored ids stay valid; earlier dates then get ids below 1.

    Rows are generated by ``spark.range`` so they are spread over tasks; the
    size is the length of the date span, not of the data. Without a span (no
    dates in the data) the calendar is empty.
    """
    n_days = 0 if start is None or end is None else (end - start).days + 1
    days = spark.range(0, max(n_days, 0))
    date = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    df = days.select(calendar_id(date, origin or start).alias("id_temps"), date.alias("date_complete"))
    return df.withColumns(C.date_parts(F.col("date_complete"))).select(*CALENDAR_COLUMNS)


def calendar_id(date_col, start: dt.date):
    """Calendar id of a date without a join: days since the span start, plus one."""
    return (F.datediff(date_col, F.lit(start).cast("date")) + 1).cast("int")


# Fixed alert list: id, precipitation type, severity, urgency level 0-3, colour.
ALERT_ROWS = [
    (1, "Aucune", "RAS", 0, "GREEN"),
    (2, "Pluie", "Jaune", 1, "YELLOW"),
    (3, "Grêle", "Orange", 2, "ORANGE"),
    (4, "Pluie", "Rouge", 3, "RED"),
    (5, "Neige", "Orange", 2, "ORANGE"),
]

ALERT_SCHEMA = T.StructType([
    T.StructField("id_alerte", T.IntegerType(), False),
    T.StructField("type_precip", T.StringType(), False),
    T.StructField("severity_index", T.StringType(), False),
    T.StructField("niveau_urgence", T.ShortType(), False),
    T.StructField("code_couleur", T.StringType(), False),
    T.StructField("description", T.StringType(), True),
])


def alert_dimension(spark: SparkSession) -> DataFrame:
    """The five seeded alert types."""
    return spark.createDataFrame([(*r, None) for r in ALERT_ROWS], ALERT_SCHEMA)


def region_dimension(zones: DataFrame) -> Ingested:
    """The zone list typed as the region table; rule breakers are quarantined.

    Rules: superficie_ha > 0; risque_secheresse one of Faible, Moyen, Élevé;
    id_region and zone_geo each unique (every copy of a repeated value is set
    aside).
    """
    w_id = Window.partitionBy("id_region")
    w_zone = Window.partitionBy("zone_geo")
    df = zones.withColumns({
        "_n_id": F.count(F.lit(1)).over(w_id),
        "_n_zone": F.count(F.lit(1)).over(w_zone),
    })
    reason = (F.when(F.col("id_region").isNull() | F.col("zone_geo").isNull(), F.lit("null_key"))
              .when(~F.coalesce(F.col("superficie_ha") > 0, F.lit(False)),
                    F.lit("superficie_not_positive"))
              .when(~F.coalesce(F.col("risque_secheresse").isin("Faible", "Moyen", "Élevé"),
                                F.lit(False)), F.lit("risque_not_in_list"))
              .when(F.col("_n_id") > 1, F.lit("repeated_id_region"))
              .when(F.col("_n_zone") > 1, F.lit("repeated_zone_geo")))
    df = df.withColumn("reason", reason).drop("_n_id", "_n_zone")
    clean = df.where(F.col("reason").isNull()).select(
        F.col("id_region").cast("int"), "zone_geo", "region_admin",
        N.to_decimal(F.col("superficie_ha"), 12, 2).alias("superficie_ha"),
        F.col("population").cast("int"), "principal_culture", "risque_secheresse",
    ).select(*REGION_COLUMNS)
    return Ingested(clean, df.where(F.col("reason").isNotNull()))


def station_dimension(current: DataFrame) -> Ingested:
    """Station dimension with standardised codes and names numbered per zone.

    ``n`` numbers the stations of a zone from 1 in station_id order, with a
    chunked exact rank so that a zone holding most stations is not numbered
    in one task.
    """
    zoned = current.where(F.col("zone_geo").isNotNull())
    token = F.upper(F.substring(X.strip_accents(F.col("zone_geo")), 1, 3))
    df = number_within(zoned, "zone_geo", "station_id", "_n").select(
        F.col("station_id").alias("id_station"),
        F.format_string("STN_%s_%03d", token, F.col("_n")).alias("code_station"),
        F.format_string("Station %s %d", F.col("zone_geo"), F.col("_n")).alias("nom_station"),
        "ville", "zone_geo", "altitude", "capteur_type",
        N.round_half_away(F.col("latitude"), 4, 9).cast("decimal(9,6)").alias("latitude"),
        N.round_half_away(F.col("longitude"), 4, 9).cast("decimal(9,6)").alias("longitude"),
        "date_installation", "actif",
    ).select(*STATION_COLUMNS)
    quarantine = current.where(F.col("zone_geo").isNull()).withColumn(
        "reason", F.lit("null_zone"))
    return Ingested(df, quarantine)


def zone_from_station_code(current_raw: DataFrame, one_per_zone: bool = False) -> DataFrame:
    """Zone derived from tokens in the station code, as the legacy loader did.

    Codes are trimmed and upper-cased; stations whose code holds none of
    HAO, GHA, SOU are dropped. The first hit in that order wins. The legacy
    loader also kept a single station per zone token; ``one_per_zone``
    reproduces that reduction deterministically by keeping the highest id.
    """
    code = F.upper(F.trim(F.col("code_station")))
    zone = (F.when(code.contains("HAO"), F.lit("Haouz"))
            .when(code.contains("GHA"), F.lit("Gharb"))
            .when(code.contains("SOU"), F.lit("Souss-Massa")))
    out = (current_raw.select("station_id", code.alias("code_station"), zone.alias("zone_geo"))
           .where(F.col("zone_geo").isNotNull()))
    if one_per_zone:
        best = out.groupBy("zone_geo").agg(F.max(F.struct("station_id", "code_station")).alias("_b"))
        out = best.select("_b.station_id", "_b.code_station", "zone_geo")
    return out


def region_ids(station_zone: DataFrame, zones: DataFrame, default_region: int = 1) -> DataFrame:
    """(station_id, id_region): the region of the station's zone, ``default_region`` if none.

    Of several regions with the same zone name, the lowest id counts.
    """
    reg = zones.groupBy(F.col("zone_geo").alias("_zone")).agg(F.min("id_region").alias("_rid"))
    joined = lookup_join(station_zone, reg, station_zone["zone_geo"] == reg["_zone"], "left")
    return joined.select("station_id",
                         F.coalesce(F.col("_rid"), F.lit(default_region)).cast("int")
                         .alias("id_region"))


def fact_key_lookup(stations_days: DataFrame, current: DataFrame, station_dim: DataFrame,
                    zones: DataFrame, calendar_start: dt.date) -> DataFrame:
    """Surrogate keys of each station-day: calendar id, station id, region id."""
    regions = region_ids(current.select("station_id", "zone_geo"), zones)
    dim_ids = station_dim.select(F.col("id_station").alias("_ids"))
    df = lookup_join(stations_days.select("station_id", "obs_date"), regions, "station_id", "left")
    df = lookup_join(df, dim_ids, df["station_id"] == dim_ids["_ids"], "left")
    return df.select(
        "station_id", "obs_date",
        calendar_id(F.col("obs_date"), calendar_start).alias("id_temps"),
        F.col("_ids").cast("long").alias("id_station"),
        F.coalesce(F.col("id_region"), F.lit(1)).cast("int").alias("id_region"))


def station_day_grid(current: DataFrame, days: DataFrame, start: dt.date,
                     end: dt.date) -> DataFrame:
    """Every calendar date for every current station, flagged when observed.

    Built by exploding the calendar span per station (no join of two
    unbounded tables); the result has exactly dates x stations rows by
    definition, spread over the station rows' partitions.
    """
    grid = current.select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_complete"), "station_id")
    seen = days.select(F.col("station_id").alias("_sid"), F.col("obs_date").alias("_d"),
                       F.lit(True).alias("_seen"))
    cond = (grid["station_id"] == seen["_sid"]) & (grid["date_complete"] == seen["_d"])
    return grid.join(seen, cond, "left").select(
        "date_complete", "station_id", F.coalesce("_seen", F.lit(False)).alias("has_observation"))
