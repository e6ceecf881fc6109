"""The station-day climate fact and the per-station-day KPI projections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridlake.functions import kpis as K
from aridlake.functions import numeric as N
from aridlake.operators.dimensions import ALERT_ROWS, calendar_id, region_ids
from aridlake.operators.joins import lookup_join
from aridlake.operators.ranking import number_within
from aridlake.operators.timeseries import dry_streak_column, idhc_30day_column
from aridlake.schemas import FACT_COLUMNS, FACT_DECIMALS


def alert_lookup(spark) -> DataFrame:
    """(type_precip, severity_index) -> alert for every label pair the feed can carry.

    An exact (type, severity) entry wins; otherwise the lowest id with that
    severity. The table has at most 5 types x 4 severities rows.
    """
    types = sorted({r[1] for r in ALERT_ROWS} | {"Pluie", "Aucune", "Grêle", "Neige"})
    rows = []
    for sev in sorted({r[2] for r in ALERT_ROWS} | {"RAS", "Jaune", "Orange", "Rouge"}):
        same_sev = sorted((r for r in ALERT_ROWS if r[2] == sev), key=lambda r: r[0])
        for typ in types + [None]:
            exact = [r for r in same_sev if r[1] == typ]
            pick = exact[0] if exact else (same_sev[0] if same_sev else None)
            if pick is not None:
                rows.append((typ, sev, pick[0], pick[3], pick[4]))
    return spark.createDataFrame(
        rows, "type_precip string, severity_index string, id_alerte int, "
              "niveau_urgence smallint, code_couleur string")


def station_day_alerts(notifications: DataFrame) -> DataFrame:
    """Alert of each notified station-day with a known severity."""
    lookup = (alert_lookup(notifications.sparkSession)
              .withColumnRenamed("severity_index", "_sev")
              .withColumnRenamed("type_precip", "_typ"))
    n = notifications.where(F.col("severity_index").isNotNull())
    cond = (n["severity_index"] == F.col("_sev")) & n["type_precip"].eqNullSafe(F.col("_typ"))
    out = lookup_join(n, lookup, cond, "left", bounded_rows=len(ALERT_ROWS) * 5 * 5)
    return out.select("station_code", "notif_date", "id_alerte", "severity_index",
                      "niveau_urgence", "code_couleur")


def with_station_day_kpis(days: DataFrame, heat_threshold: float = 35) -> DataFrame:
    """Add the stored KPIs to clean station-days.

    Adds idhc_30j, n_days, jours_sans_pluie, the exact score numerator
    ``_k``, score_risque, niveau_stress_hydrique (unrounded score) and
    flag_alerte_temperature (unrounded temperature). Both windows share one
    partitioning by station and order by date.
    """
    df = dry_streak_column(idhc_30day_column(days))
    t_h = N.hundredths(F.col("temperature_max"))
    idhc_h = F.when(F.col("idhc_raw_h").isNotNull(), F.greatest(F.col("idhc_raw_h"), F.lit(0)))
    df = df.withColumn("_k", K.risk_score_k(t_h, idhc_h, F.col("jours_sans_pluie")))
    return df.withColumns({
        "score_risque": K.score_from_k(F.col("_k")),
        "niveau_stress_hydrique": K.water_stress_level(F.col("_k")),
        "flag_alerte_temperature": K.heat_flag(F.col("temperature_max"), heat_threshold),
    })


def number_rows_by_date(df: DataFrame, start_id: int = 1, id_col: str = "id_releve") -> DataFrame:
    """Number rows consecutively in (obs_date, station_id) order without a global sort window.

    Rows are ranked inside each date (a chunked exact rank, so a date with a
    great many stations is not ranked in one task), and each date gets the
    cumulative count of earlier dates as offset. The offset table has one row
    per date, so the only global window runs over dates, not over facts.
    """
    per_date = df.groupBy("obs_date").agg(F.count(F.lit(1)).alias("_cnt"))
    w_all = Window.orderBy("obs_date").rowsBetween(Window.unboundedPreceding, 0)
    offsets = per_date.select(
        F.col("obs_date").alias("_od"),
        (F.sum("_cnt").over(w_all) - F.col("_cnt")).alias("_offset"))
    ranked = number_within(df, "obs_date", "station_id", "_rank")
    out = lookup_join(ranked, offsets, ranked["obs_date"] == offsets["_od"], "left")
    return (out.withColumn(id_col, (F.col("_offset") + F.col("_rank") + (start_id - 1)).cast("long"))
            .drop("_od", "_offset", "_rank"))


def station_day_facts(days: DataFrame, current: DataFrame, zones: DataFrame,
                      notifications: DataFrame, calendar_start: dt.date,
                      heat_threshold: float = 35, number: bool = True) -> DataFrame:
    """Build the climate fact from clean station-days.

    ``days``: observations_ingest rows; ``current``: current stations;
    ``notifications``: ingested notifications (for the alert link).
    """
    # Both ingests leave their rows hash-partitioned by (station, date), so the
    # alert link is joined before the per-station windows, without a shuffle.
    alerts = station_day_alerts(notifications).select(
        F.col("station_code").alias("_sc"), F.col("notif_date").alias("_nd"), "id_alerte")
    df = lookup_join(days, alerts,
                     (days["station_id"] == alerts["_sc"]) & (days["obs_date"] == alerts["_nd"]),
                     "left").drop("_sc", "_nd")
    df = with_station_day_kpis(df, heat_threshold)
    regions = region_ids(current.select("station_id", "zone_geo"), zones)
    df = lookup_join(df, regions, "station_id", "left")
    df = df.withColumn("id_temps", calendar_id(F.col("obs_date"), calendar_start))
    df = df.withColumn("id_region", F.coalesce(F.col("id_region"), F.lit(1)).cast("int"))
    typed = {c: N.to_decimal(F.col(c), t.precision, t.scale) for c, t in FACT_DECIMALS.items()}
    df = df.withColumns(typed)
    if number:
        df = number_rows_by_date(df)
    else:
        df = df.withColumn("id_releve", F.lit(None).cast("long"))
    return df.select(*FACT_COLUMNS)
