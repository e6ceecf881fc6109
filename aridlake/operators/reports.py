"""Dashboard views and KPI reports over the station-day fact.

Reports join the fact only to the dimensions they need (an unused join is
not eliminated by the optimiser) and every dimension join goes through
``lookup_join``. Aggregates are partial/final hash aggregates;
means are exact (integer hundredths) and rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridlake.functions import calendar as C
from aridlake.functions import kpis as K
from aridlake.functions import numeric as N
from aridlake.operators.dimensions import ALERT_ROWS
from aridlake.operators.joins import lookup_join
from aridlake.operators.ranking import top_k_within
from aridlake.schemas import DASHBOARD_COLUMNS, PRIORITY_COLUMNS


def station_day_status(facts: DataFrame) -> DataFrame:
    """The four dashboard labels of each fact row, on its stored values."""
    return facts.select(
        "station_id", "obs_date",
        K.idhc_category(F.col("idhc_30j")).alias("categorie_idhc"),
        K.temperature_status(F.col("temperature_max")).alias("statut_temperature"),
        K.drought_status(F.col("jours_sans_pluie")).alias("statut_secheresse"),
        K.risk_category(F.col("score_risque")).alias("categorie_risque"))


def _with_station(facts: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Inner join to the station dimension (stations without a zone drop out)."""
    dim = station_dim.select(F.col("id_station").alias("_ids"), "nom_station", "ville", "zone_geo")
    return lookup_join(facts, dim, facts["station_id"] == dim["_ids"], "inner").drop("_ids")


def _with_alert(facts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Left join to the alert list, a fixed seed table of a few rows."""
    dim = alerts.select(F.col("id_alerte").alias("_ida"), "severity_index", "code_couleur")
    return lookup_join(facts, dim, facts["id_alerte"] == dim["_ida"], "left",
                       bounded_rows=len(ALERT_ROWS)).drop("_ida")


def dashboard_kpis(facts: DataFrame, station_dim: DataFrame, regions: DataFrame,
                   alerts: DataFrame) -> DataFrame:
    """Every station-day with calendar, station, region attributes, labels and alert colour.

    Calendar attributes are derived from the date itself: the calendar is
    dense over the observed span, so its inner join keeps every fact and a
    lookup would only add a join.
    """
    df = _with_station(facts, station_dim)
    reg = regions.select(F.col("id_region").alias("_idr"), "region_admin")
    df = lookup_join(df, reg, df["id_region"] == reg["_idr"], "inner").drop("_idr")
    df = _with_alert(df, alerts)
    d = F.col("obs_date")
    return df.select(
        d.alias("date_complete"), F.year(d).cast("smallint").alias("annee"),
        F.month(d).cast("smallint").alias("mois"), C.season(d).alias("saison"),
        "nom_station", "ville", "zone_geo", "region_admin", "temperature_max",
        "temperature_moy", "humidite_moyenne", "precipitations_jour", "idhc_30j",
        K.idhc_category(F.col("idhc_30j")).alias("categorie_idhc"),
        K.temperature_status(F.col("temperature_max")).alias("statut_temperature"),
        K.drought_status(F.col("jours_sans_pluie")).alias("statut_secheresse"),
        "severity_index", "code_couleur", "score_risque",
        K.risk_category(F.col("score_risque")).alias("categorie_risque"),
        "niveau_stress_hydrique", "qualite_donnee",
    ).select(*DASHBOARD_COLUMNS)


def alert_priorities(facts: DataFrame, station_dim: DataFrame, alerts: DataFrame,
                     ordered: bool = True) -> DataFrame:
    """All station-days with URGENT / SURVEILLANCE priority, most urgent first."""
    df = _with_alert(_with_station(facts, station_dim), alerts)
    df = df.select(
        "nom_station", "ville", "zone_geo", F.col("obs_date").alias("date_complete"),
        "temperature_max", "idhc_30j", "jours_sans_pluie", "score_risque",
        "severity_index", "code_couleur",
        K.alert_priority(F.col("temperature_max"), F.col("idhc_30j"), F.col("score_risque"))
        .alias("priorite")).select(*PRIORITY_COLUMNS)
    if ordered:
        df = df.orderBy(F.col("priorite").desc(), F.col("score_risque").desc_nulls_first())
    return df


def urgent_alerts(priorities: DataFrame) -> DataFrame:
    """The URGENT rows of the priority list, highest score first (NULL first)."""
    return (priorities.where(F.col("priorite") == K.URGENT)
            .orderBy(F.col("score_risque").desc_nulls_first()))


def _h(col: str):
    return N.hundredths(F.col(col))


def idhc_by_zone(facts_with_station: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Mean deficit and deficit-band counts per zone for dates >= as_of - days."""
    df = facts_with_station.where(F.col("obs_date") >= F.date_sub(F.lit(as_of), days))
    idhc = F.col("idhc_30j")
    out = df.groupBy("zone_geo").agg(
        N.exact_mean_agg(_h("idhc_30j"), 1, 8).alias("idhc_moyen"),
        F.count_if(idhc < 50).alias("normal"),
        F.count_if(idhc.between(50, 100)).alias("modere"),
        F.count_if(idhc > 100).alias("critique"),
        F.count(F.lit(1)).alias("total_stations"))
    return out.orderBy(F.col("idhc_moyen").desc_nulls_first())


def extreme_heat(facts_with_station: DataFrame) -> DataFrame:
    """Heat record, alert and extreme days and mean maximum per station above 40 °C."""
    t = F.col("temperature_max")
    out = facts_with_station.groupBy("nom_station", "ville", "zone_geo").agg(
        F.max(t).alias("record_chaleur"),
        F.count_if(t > 40).alias("jours_alerte"),
        F.count_if(t > 45).alias("jours_extreme"),
        N.exact_mean_agg(_h("temperature_max"), 1, 5).alias("moyenne"))
    return out.where(F.col("record_chaleur") > 40).orderBy(F.col("record_chaleur").desc())


def drought_by_zone(facts_with_station: DataFrame) -> DataFrame:
    """Mean dry days, vigilance and drought-alert counts and the longest streak per zone."""
    d = F.col("jours_sans_pluie")
    out = facts_with_station.groupBy("zone_geo").agg(
        N.mean_rounded(F.sum(d.cast("long") * 100), F.count(d), 2, 1, 8).alias("jours_secs_moyens"),
        F.count_if(d > 10).alias("vigilance"),
        F.count_if(d > 20).alias("alerte_secheresse"),
        F.max(d).alias("record_secheresse"))
    return out.orderBy(F.col("jours_secs_moyens").desc_nulls_first())


def dashboard_recent(dashboard: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Dashboard rows dated >= as_of - days, by zone then newest date."""
    return (dashboard.where(F.col("date_complete") >= F.date_sub(F.lit(as_of), days))
            .orderBy(F.col("zone_geo").asc_nulls_last(), F.col("date_complete").desc()))


def dashboard_latest(dashboard: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent dashboard rows (a top-k report)."""
    return (dashboard.select("date_complete", "nom_station", "temperature_max",
                             "score_risque", "categorie_risque")
            .orderBy(F.col("date_complete").desc(), F.col("nom_station").asc())
            .limit(n))


def kpi_summary(facts: DataFrame) -> DataFrame:
    """Three-line KPI summary in one pass over the fact."""
    agg = facts.agg(
        F.count(F.lit(1)).alias("n"),
        N.exact_mean_agg(_h("idhc_30j"), 1, 8).alias("m1"),
        F.count_if(F.col("idhc_30j") > 100).alias("c1"),
        N.exact_mean_agg(_h("temperature_max"), 1, 8).alias("m2"),
        F.count_if(F.col("temperature_max") > 40).alias("c2"),
        N.exact_mean_agg(_h("score_risque"), 1, 8).alias("m5"),
        F.count_if(F.col("score_risque") > 75).alias("c5"))
    def line(label, mean, crit):
        return F.struct(F.lit(label).alias("indicateur"), F.col("n").alias("stations"),
                        F.col(mean).alias("moyenne"), F.col(crit).alias("critiques"))

    return agg.select(F.explode(F.array(
        line("KPI 1 - IDHC", "m1", "c1"),
        line("KPI 2 - Température", "m2", "c2"),
        line("KPI 5 - Score Risque", "m5", "c5"),
    )).alias("r")).select("r.*")


def zone_month_kpis(priorities: DataFrame) -> DataFrame:
    """Monthly KPI panel per zone with zone subtotals and a grand total (one rollup)."""
    df = priorities.withColumns({"annee": F.year("date_complete").cast("int"),
                                 "mois": F.month("date_complete").cast("int")})
    out = df.rollup("zone_geo", "annee", "mois").agg(
        F.count(F.lit(1)).alias("station_days"),
        F.max("temperature_max").alias("temp_max_record"),
        N.exact_mean_agg(_h("idhc_30j"), 1, 8).alias("idhc_mean"),
        F.count_if(F.col("jours_sans_pluie") > 20).alias("drought_days"),
        F.count_if(F.col("priorite") == K.URGENT).alias("urgent_days"),
        F.grouping_id().alias("_gid"))
    # grouping_id bits: zone_geo=4, annee=2, mois=1; (zone, year) subtotals are not reported
    level = (F.when(F.col("_gid") == 0, F.lit("month"))
             .when(F.col("_gid") == 3, F.lit("zone"))
             .when(F.col("_gid") == 7, F.lit("total")))
    return (out.withColumn("level", level).where(F.col("level").isNotNull())
            .select("level", "zone_geo", "annee", "mois", "station_days", "temp_max_record",
                    "idhc_mean", "drought_days", "urgent_days"))


def zone_daily_risk_map(priorities: DataFrame) -> DataFrame:
    """Per zone and day: worst score and counts per risk category and urgent stations."""
    cat = K.risk_category(F.col("score_risque"))
    return priorities.groupBy("zone_geo", "date_complete").agg(
        F.max("score_risque").alias("max_score"),
        F.count_if(cat == K.FAIBLE).alias("n_faible"),
        F.count_if(cat == K.MODERE).alias("n_modere"),
        F.count_if(cat == K.ELEVE).alias("n_eleve"),
        F.count_if(cat == K.CRITIQUE).alias("n_critique"),
        F.count_if(F.col("priorite") == K.URGENT).alias("n_urgent"),
        F.count(F.lit(1)).alias("n_stations"))


def season_zone_profile(dashboard: DataFrame) -> DataFrame:
    """Climate profile per zone, calendar year and season."""
    t_h, i_h, r_h = _h("temperature_max"), _h("idhc_30j"), _h("precipitations_jour")
    out = dashboard.groupBy("zone_geo", F.col("annee").cast("int").alias("annee"), "saison").agg(
        F.count(F.lit(1)).alias("station_days"),
        (F.sum(t_h) / F.count(t_h) / 100).alias("temp_max_mean"),
        (F.sum(i_h) / F.count(i_h) / 100).alias("idhc_mean"),
        F.sum(F.col("precipitations_jour")).cast("decimal(14,2)").alias("rain_total"),
        F.count_if(F.col("precipitations_jour") > 0).alias("rainy_days"),
        F.count_if(F.col("categorie_risque") == K.CRITIQUE).alias("critical_days"))
    return out


def station_risk_ranking(priorities: DataFrame, as_of: dt.date, days: int = 30,
                         top: int = 10) -> DataFrame:
    """Top ``top`` stations per zone by exact mean risk over the last ``days`` dates.

    The mean is compared exactly: a window can hold at most ``days`` scores,
    so a decimal with 12 fractional digits separates any two distinct means.
    The per-zone top-k runs in two stages over one row per station.
    """
    df = priorities.where(F.col("date_complete").between(F.date_sub(F.lit(as_of), days - 1),
                                                         F.lit(as_of)))
    s_h = _h("score_risque")
    agg = (df.groupBy("zone_geo", "nom_station")
           .agg(F.sum(s_h).alias("_s"), F.count(s_h).alias("_n"),
                F.count(F.lit(1)).alias("n_days"))
           .where(F.col("_n") > 0))
    exact = (F.col("_s").cast("decimal(38,0)") / F.col("_n").cast("decimal(38,0)")).cast(
        "decimal(38,12)")
    agg = agg.withColumn("_exact", exact)
    ranked = top_k_within(agg, "zone_geo", [F.col("_exact").desc(), F.col("nom_station").asc()],
                          top, bucket_key="nom_station")
    return ranked.select(
        "zone_geo", "rank", "nom_station",
        N.mean_rounded(F.col("_s"), F.col("_n"), 2, 2, 7).alias("mean_score"), "n_days")


def alert_frequency(facts: DataFrame, current: DataFrame, alerts: DataFrame) -> DataFrame:
    """Station-days per zone, month and alert severity, with their share of the zone-month."""
    zones = current.select(F.col("station_id").alias("_sid"), "zone_geo")
    df = lookup_join(facts, zones, facts["station_id"] == zones["_sid"], "left")
    df = _with_alert(df, alerts)
    counts = df.groupBy("zone_geo", F.year("obs_date").cast("int").alias("annee"),
                        F.month("obs_date").cast("int").alias("mois"), "severity_index") \
        .agg(F.count(F.lit(1)).alias("n_days"))
    total = F.sum("n_days").over(Window.partitionBy("zone_geo", "annee", "mois"))
    return counts.withColumn("share", F.col("n_days") / total)


def warehouse_stats(tables: dict[str, DataFrame], facts: DataFrame) -> DataFrame:
    """Post-load statistics as (metric, value): table row counts, mean score, heat flags.

    ``tables`` maps each warehouse table name to its DataFrame. The fact's
    mean score and heat-flag count come from one aggregate over the fact.
    """
    parts = [df.agg(F.count(F.lit(1)).cast("decimal(20,1)").alias("value"))
             .select(F.lit(name).alias("metric"), "value") for name, df in tables.items()]
    stats = facts.agg(
        N.exact_mean_agg(_h("score_risque"), 1, 20).alias("score_moyen"),
        F.count_if(F.col("flag_alerte_temperature")).cast("decimal(20,1)").alias("alertes_temperature"))
    parts.append(stats.select(F.explode(F.array(
        F.struct(F.lit("score_moyen").alias("metric"), F.col("score_moyen").alias("value")),
        F.struct(F.lit("alertes_temperature").alias("metric"),
                 F.col("alertes_temperature").alias("value")))).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zone_water_balance(days: DataFrame, current: DataFrame) -> DataFrame:
    """Monthly evapotranspiration and rain totals per zone, and their difference.

    The deficit KPI accumulates ET0 minus rain per station; this is the same
    balance summed per zone and month, over station-days where both are known
    (``balance_days``), with the raw totals over all known values.
    """
    zones = current.select(F.col("station_id").alias("_sid"), "zone_geo")
    df = lookup_join(days, zones, days["station_id"] == zones["_sid"], "left")
    et0, rain = _h("et0_mm"), _h("precipitations_jour")
    both = F.col("et0_mm").isNotNull() & F.col("precipitations_jour").isNotNull()
    out = df.groupBy("zone_geo", F.year("obs_date").cast("int").alias("annee"),
                     F.month("obs_date").cast("int").alias("mois")).agg(
        F.count(F.lit(1)).alias("station_days"),
        F.sum(et0).alias("_et0"), F.sum(rain).alias("_rain"),
        F.sum(F.when(both, et0 - rain)).alias("_bal"), F.count_if(both).alias("balance_days"))
    return out.select(
        "zone_geo", "annee", "mois", "station_days",
        N.units_to_decimal(F.col("_et0"), 2, 14).alias("et0_total"),
        N.units_to_decimal(F.col("_rain"), 2, 14).alias("rain_total"),
        N.units_to_decimal(F.col("_bal"), 2, 14).alias("balance"), "balance_days")
