"""Job functions: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the raw feeds as Parquet files
(``station_registry``, ``hourly_readings``, ``rain_notifications``,
``daily_observations``, ``zone_regions``). Jobs that publish tables write
them under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt

from aridlake.functions import calendar as C
from aridlake.functions import kpis as K
from aridlake.functions import numeric as N
from aridlake.operators import dimensions as D
from aridlake.operators import facts as FA
from aridlake.operators import forecast as FC
from aridlake.operators import history as H
from aridlake.operators import neighbours as NB
from aridlake.operators import quality as Q
from aridlake.operators import readings as RD
from aridlake.operators import reports as R
from aridlake.operators import timeseries as TS
from aridlake.operators.ingest import clean_readings, current_station_versions, normalise_notifications
from aridlake.operators.joins import lookup_join
from aridlake.plans import catalog as CA
from aridlake.plans import csv_load as CL
from aridlake.plans import summaries as SU
from aridlake.plans import update as U
from aridlake.plans import warehouse as W
from aridlake.plans.star import Star
from aridlake.plans.tables import (load_if_empty, merge_stations, overwrite_table,
                                   publish_ingest)
from aridlake.session import run_folder
from aridlake.sources import exports as E
from aridlake.sources.storage import VersionedTable
from aridlake.sources.table_set import TableSet

# ----------------------------------------------------------------------------- ingest


def station_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the station master export into the stored station table (latest version wins)."""
    return merge_stations(Star(spark, data_dir).current, run_folder(spark, "stations") + "/current")


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods during which each station's attributes stayed the same."""
    feeds = Star(spark, data_dir).feeds
    return H.station_history(feeds.registry, feeds.zones)


def station_days_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station-day with the zone and sensor that its station had on that day."""
    return H.with_attributes_of_the_day(Star(spark, data_dir).days.select("station_id", "obs_date"), station_history(
        spark, data_dir), ["zone_geo", "capteur_type"])


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one clean reading per (station, time stamp), partitioned by reading date."""
    return publish_ingest(spark, Star(spark, data_dir).readings,
                          run_folder(spark, "readings") + "/readings_clean",
                          "reading_ts", "reading_date")


def notifications_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one normalised rain notification per (station, day)."""
    return publish_ingest(spark, Star(spark, data_dir).notifications,
                          run_folder(spark, "notifications") + "/notifications_clean",
                          "notif_date", "month", period="month")


def observations_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one clean station-day per (station, date)."""
    return publish_ingest(spark, Star(spark, data_dir).observations,
                          run_folder(spark, "observations") + "/station_days",
                          "obs_date", "month", period="month")


# ----------------------------------------------------------------------------- dimensions


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar over the observed span, replacing the stored calendar."""
    return overwrite_table(Star(spark, data_dir).calendar, run_folder(spark, "dims") + "/dim_temps")


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station dimension with standardised codes, replacing the stored one; zone-less
    stations go to quarantine."""
    stations = Star(spark, data_dir).stations
    root = run_folder(spark, "dims")
    stations.quarantine.write.mode("overwrite").parquet(root + "/dim_station_quarantine")
    return overwrite_table(stations.clean, root + "/dim_station")


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension from the zone list, loaded only into an empty region table."""
    regions = Star(spark, data_dir).regions
    root = run_folder(spark, "dims")
    regions.quarantine.write.mode("overwrite").parquet(root + "/dim_region_quarantine")
    return load_if_empty(regions.clean, root + "/dim_region")


def zone_from_station_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy zone of each station derived from its code."""
    star = Star(spark, data_dir)
    return D.zone_from_station_code(current_station_versions(star.feeds.registry))


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys (calendar, station, region) of every station-day."""
    star = Star(spark, data_dir)
    return D.fact_key_lookup(star.days, star.current, star.station_dim, star.feeds.zones,
                             star.span[0])


def station_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar date paired with every current station."""
    star = Star(spark, data_dir)
    start, end = star.span
    return D.station_day_grid(star.current, star.days, start, end)


# ----------------------------------------------------------------------------- KPIs


def station_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The climate fact: one row per station-day with keys, measures and KPIs."""
    return Star(spark, data_dir).facts


def idhc_30day(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI 1: 30-day cumulative water deficit per station-day."""
    df = TS.idhc_30day_column(Star(spark, data_dir).days)
    return df.select("station_id", "obs_date", "idhc_30j", "n_days")


def dry_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI 3: consecutive rainless days ending on each station-day."""
    df = TS.dry_streak_column(Star(spark, data_dir).days)
    return df.select("station_id", "obs_date", "jours_sans_pluie")


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI 5: composite risk score per station-day."""
    return Star(spark, data_dir).kpis.select("station_id", "obs_date", "score_risque")


def _kpi_inputs(star: Star) -> DataFrame:
    df = star.kpis
    idhc_h = F.when(F.col("idhc_raw_h").isNotNull(), F.greatest(F.col("idhc_raw_h"), F.lit(0)))
    return df.withColumns({"_t_h": N.hundredths(F.col("temperature_max")), "_i_h": idhc_h})


def risk_score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generator's linear-cap variant of the risk score."""
    df = _kpi_inputs(Star(spark, data_dir))
    k = K.risk_score_linear_k(F.col("_t_h"), F.col("_i_h"), F.col("jours_sans_pluie"))
    return df.select("station_id", "obs_date", K.score_from_k(k).alias("score_linear"))


def risk_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score variant weighting deficit, temperature and alert urgency 40/30/30."""
    star = Star(spark, data_dir)
    df = _kpi_inputs(star)
    alerts = FA.station_day_alerts(star.notifications.clean).select(
        F.col("station_code").alias("_sc"), F.col("notif_date").alias("_nd"), "niveau_urgence")
    df = df.join(alerts, (df["station_id"] == alerts["_sc"]) & (df["obs_date"] == alerts["_nd"]),
                 "left")
    k = K.risk_score_alerts_k(F.col("_t_h"), F.col("_i_h"), F.col("niveau_urgence"))
    return df.select("station_id", "obs_date", K.score_from_k(k).alias("score_alertes"))


def water_stress_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water stress class of each station-day from the unrounded score."""
    return Star(spark, data_dir).kpis.select("station_id", "obs_date", "niveau_stress_hydrique")


def heat_flag(spark: SparkSession, data_dir: str, threshold: float = 35) -> DataFrame:
    """Station-days whose maximum temperature exceeds the heat threshold."""
    return Star(spark, data_dir).days.select(
        "station_id", "obs_date",
        K.heat_flag(F.col("temperature_max"), threshold).alias("flag_alerte_temperature"))


def idhc_one_day_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy one-day deficit proxy from the day's rain."""
    return Star(spark, data_dir).days.select(
        "station_id", "obs_date",
        K.idhc_proxy(N.to_decimal(F.col("precipitations_jour"), 12, 2)).alias("idhc_proxy"))


def derive_temperatures(spark: SparkSession, data_dir: str, mean_offset: float = 3,
                        min_offset: float = 8) -> DataFrame:
    """Fill missing mean and minimum temperatures from the maximum with fixed offsets."""
    df = Star(spark, data_dir).days
    tmax = N.to_decimal(F.col("temperature_max"), 7, 2)
    moy = N.to_decimal(F.col("temperature_moy"), 7, 2)
    mn = N.to_decimal(F.col("temperature_min"), 7, 2)
    return df.select(
        "station_id", "obs_date",
        F.coalesce(moy, tmax - F.lit(mean_offset)).cast("decimal(5,2)").alias("temperature_moy"),
        F.coalesce(mn, tmax - F.lit(min_offset)).cast("decimal(5,2)").alias("temperature_min"),
        (moy.isNull() & tmax.isNotNull()).alias("derived_moy"),
        (mn.isNull() & tmax.isNotNull()).alias("derived_min"))


def clamp_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp maximum temperature to [-5, 45] and the raw 30-day deficit to >= 0."""
    df = Star(spark, data_dir).kpis
    t = N.to_decimal(F.col("temperature_max"), 7, 2)
    idhc_raw = N.units_to_decimal(F.col("idhc_raw_h"), 2, 12)
    t_c = N.clamp(t, -5, 45)
    i_c = N.clamp(idhc_raw, 0, None)
    changed = F.coalesce(t_c != t, F.lit(False)) | F.coalesce(i_c != idhc_raw, F.lit(False))
    return df.select("station_id", "obs_date", t_c.cast("decimal(5,2)").alias("temperature_max"),
                     i_c.cast("decimal(8,2)").alias("idhc_30j"), changed.alias("clamped"))


def station_day_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dashboard labels of every station-day."""
    return R.station_day_status(Star(spark, data_dir).report_facts)


def risk_trend_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day moving mean of each station's risk score and its weekly change."""
    return TS.risk_trend(Star(spark, data_dir).report_facts)


# ----------------------------------------------------------------------------- reports


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard table."""
    return Star(spark, data_dir).dashboard


def alert_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priority list of every station-day, most urgent first."""
    star = Star(spark, data_dir)
    return R.alert_priorities(star.report_facts, star.station_dim, star.alert_dim)


def urgent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URGENT station-days, highest risk first."""
    return R.urgent_alerts(Star(spark, data_dir).priorities)


def idhc_by_zone(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """KPI 1 by zone over the last 30 days."""
    star = Star(spark, data_dir)
    return R.idhc_by_zone(star.facts_with_station, as_of or star.as_of)


def extreme_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI 2 per station, for stations that passed 40 °C."""
    return R.extreme_heat(Star(spark, data_dir).facts_with_station)


def drought_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI 3 by zone."""
    return R.drought_by_zone(Star(spark, data_dir).facts_with_station)


def dashboard_recent(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Dashboard rows of the last seven days."""
    star = Star(spark, data_dir)
    return R.dashboard_recent(star.dashboard, as_of or star.as_of)


def dashboard_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recent dashboard rows."""
    return R.dashboard_latest(Star(spark, data_dir).dashboard)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-line KPI summary of the whole fact."""
    return R.kpi_summary(Star(spark, data_dir).report_facts)


def zone_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPI panel per zone with zone and grand totals."""
    return R.zone_month_kpis(Star(spark, data_dir).priorities)


def zone_daily_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily risk map per zone."""
    return R.zone_daily_risk_map(Star(spark, data_dir).priorities)


def season_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate profile per zone, year and season."""
    return R.season_zone_profile(Star(spark, data_dir).dashboard)


def station_risk_ranking(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Ten riskiest stations per zone over the last 30 days."""
    star = Star(spark, data_dir)
    return R.station_risk_ranking(star.priorities, as_of or star.as_of)


def alert_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI 4: alert frequency by zone, month and severity."""
    star = Star(spark, data_dir)
    return R.alert_frequency(star.report_facts, star.current, star.alert_dim)


def station_day_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert type of every notified station-day."""
    return FA.station_day_alerts(Star(spark, data_dir).notifications.clean)


# ----------------------------------------------------------------------------- notifications


def rain_severity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications whose reported severity disagrees with the notified amount."""
    n = Star(spark, data_dir).notifications.clean.where(F.col("precip_mm").isNotNull())
    expected = K.rain_severity(F.col("precip_mm"))
    return n.where(F.col("severity_index").isNull() | (F.col("severity_index") != expected)).select(
        "station_code", "notif_date", "precip_mm", "severity_index",
        expected.alias("expected_severity"), K.rain_type(F.col("precip_mm")).alias("expected_type"))


def alert_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard alert text of each notified station-day."""
    n = Star(spark, data_dir).notifications.clean.where(F.col("precip_mm").isNotNull())
    msg = K.alert_message(K.rain_severity(F.col("precip_mm")), F.col("precip_mm"))
    return n.select("station_code", "notif_date", msg.alias("alert_msg"))


def rain_feeds_reconcile(spark: SparkSession, data_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Notified rain against measured rain for every notified station-day."""
    star = Star(spark, data_dir)
    n = star.notifications.clean.select(F.col("station_code").alias("station_id"),
                                        F.col("notif_date").alias("obs_date"),
                                        F.col("precip_mm").alias("rain_notified"))
    o = star.days.select("station_id", "obs_date",
                         F.col("precipitations_jour").alias("rain_observed"),
                         F.lit(True).alias("_present"))
    df = n.join(o, ["station_id", "obs_date"], "left")
    a, b = F.col("rain_notified"), F.col("rain_observed")
    status = (F.when(F.col("_present").isNull(), F.lit("no_observation"))
              .when(a.isNull() | b.isNull(), F.lit("unknown"))
              .when(F.abs(N.hundredths(a) - N.hundredths(b)) <= int(round(tolerance * 100)),
                    F.lit("agree"))
              .otherwise(F.lit("disagree")))
    return df.select("station_id", "obs_date", "rain_notified", "rain_observed",
                     status.alias("status"))


# ----------------------------------------------------------------------------- quality


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted station-days breaking the fact's rules, one row per broken rule."""
    return Q.constraint_violations(Star(spark, data_dir).observations_kept.clean)


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and length violations of current station rows."""
    return Q.column_violations(current_station_versions(Star(spark, data_dir).feeds.registry))


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inconsistency of the feeds, appended to one audit table."""
    return W.audit_log(spark, data_dir, run_folder(spark, "audit"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring more than once in the raw feeds."""
    f = Star(spark, data_dir).feeds
    return Q.duplicate_keys(f.observations, f.readings, f.notifications, f.registry)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed station ids with no registry station."""
    f = Star(spark, data_dir).feeds
    return Q.orphan_facts(f.observations, f.readings, f.notifications, f.registry)


def verify_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored KPIs out of range or disagreeing with their formula."""
    return Q.verify_kpis(Star(spark, data_dir).report_facts)


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows missing their calendar, station or region."""
    star = Star(spark, data_dir)
    return Q.integrity_report(star.report_facts, star.calendar, star.station_dim,
                              star.region_dim)


def region_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station zones missing from the region list."""
    star = Star(spark, data_dir)
    return Q.region_coverage(star.current, star.feeds.zones)


# ----------------------------------------------------------------------------- readings


def readings_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings rolled up to station-days."""
    return RD.daily_rollup(Star(spark, data_dir).reading_values)


def readings_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours covered and missing per station-day."""
    return RD.completeness(Star(spark, data_dir).reading_keys)


def readings_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late readings and worst delay per station-day."""
    return RD.late_arrivals(Star(spark, data_dir).feeds.readings)


def station_reading_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading volume, share and re-sends per station in the raw feed."""
    return RD.station_volume(Star(spark, data_dir).feeds.readings)


def stations_reporting_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per day."""
    return RD.stations_reporting(Star(spark, data_dir).reading_keys)


def zone_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature quantiles per zone and month."""
    star = Star(spark, data_dir)
    return RD.zone_quantiles(star.reading_values, star.current)


def rolling_zone_summaries(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Readings, stations and temperature quantiles of the last ``days`` dates, per zone and date."""
    tables = TableSet(spark, run_folder(spark, "summaries"))
    SU.renew_summaries(tables, Star(spark, data_dir).feeds)
    return SU.rolling_summaries(tables.read(SU.TABLE), days)


def readings_sample(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Fixed-size uniform sample of clean readings."""
    return RD.sample(Star(spark, data_dir).reading_values, n, seed)


def readings_observations_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor daily maximum against the submitted station-day maximum."""
    star = Star(spark, data_dir)
    return RD.reconcile_with_observations(RD.daily_rollup(star.reading_values), star.days)


# ----------------------------------------------------------------------------- series


def heatwave_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least three consecutive days above 40 °C."""
    t = F.col("temperature_max")
    out = TS.episodes(Star(spark, data_dir).days, t > 40, 3, {
        "peak_temp": F.max(t).cast("decimal(5,2)"),
        "alert_days": F.count_if(t > 45).cast("int")})
    return out.select("station_id", "start_date", "end_date", "n_days", "peak_temp", "alert_days")


def drought_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of more than ten consecutive rainless days, with the station's zone."""
    star = Star(spark, data_dir)
    e_h = N.hundredths(F.col("et0_mm"))
    out = TS.episodes(star.days, F.col("precipitations_jour") == 0, 11, {
        "_et0_h": F.sum(e_h), "_et0_n": F.count(e_h)})
    zones = star.current.select(F.col("station_id").alias("_sid"), "zone_geo")
    out = lookup_join(out, zones, out["station_id"] == zones["_sid"], "left")
    return out.select(
        "station_id", "zone_geo", "start_date", "end_date", "n_days",
        (F.col("n_days") > 20).alias("severe"),
        F.when(F.col("_et0_n") > 0, N.units_to_decimal(F.col("_et0_h"), 2, 8)).alias("et0_total"))


def station_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted station-days completed from the sensor and rain feeds, with their dry streaks."""
    star = Star(spark, data_dir)
    return TS.dry_streak_column(RD.backfill_station_days(
        star.days, RD.daily_rollup(star.reading_values), star.notifications.clean)).drop("_day")


def temperature_forecast(spark: SparkSession, data_dir: str, split: dt.date | None = None) -> DataFrame:
    """Each station's maximum temperature a week ahead, for the days from ``split`` on."""
    star = Star(spark, data_dir)
    last = star.days.agg(F.max("obs_date")).first()[0] if split is None else None
    return FC.temperature_forecast(star.days, split or (last or dt.date.max) - dt.timedelta(days=60))


def alert_lead_time(spark: SparkSession, data_dir: str, lookback: int = 7) -> DataFrame:
    """How many days ahead of each heat wave or drought a station's first alert was notified.

    A rain alert is a notification above RAS, a heat alert a reading above 40 °C;
    versions that were replaced later count too.
    """
    feeds = Star(spark, data_dir).feeds
    span = ["station_id", "start_date", "end_date"]
    episodes = heatwave_episodes(spark, data_dir).select(F.lit("heat").alias("kind"), *span).unionByName(
        drought_episodes(spark, data_dir).select(F.lit("drought").alias("kind"), *span))
    rain = normalise_notifications(feeds.notifications).where(
        F.col("notif_date").isNotNull() & F.col("severity_index").isin("Jaune", "Orange", "Rouge")).select(
        F.col("station_code").alias("station_id"), F.lit("rain").alias("alert_type"), F.col("issued_at").alias("alert_at"))
    heat = clean_readings(feeds.readings).where(F.col("reading_ts").isNotNull() & (F.col("temp_c") > 40)).select(
        F.col("st_id").alias("station_id"), F.lit("heat").alias("alert_type"), F.col("received_at").alias("alert_at"))
    return TS.first_alerts(episodes, rain.unionByName(heat), lookback)


def sensor_drift(spark: SparkSession, data_dir: str, min_days: int = 30) -> DataFrame:
    """When each station's temperatures shifted most against its five nearest neighbours'."""
    star = Star(spark, data_dir)
    path = run_folder(spark, "hourly_temperatures")
    NB.hourly_temperatures(star.reading_values).write.parquet(path)
    return NB.sensor_drift(spark.read.parquet(path), NB.nearest_stations(star.current), min_days)


def regional_heat_events(spark: SparkSession, data_dir: str, max_km: float = 100) -> DataFrame:
    """Hot days of stations near each other, joined into regional events."""
    star = Star(spark, data_dir)
    return NB.regional_heat_events(RD.heat_alerts(star.reading_values), star.current, max_km)


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-range maximum temperatures replaced by the prior seven-day mean."""
    return TS.replace_outliers(Star(spark, data_dir).observations_kept.clean)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing maximum temperature and humidity imputed by the zone-season mean."""
    star = Star(spark, data_dir)
    zones = star.current.select(F.col("station_id").alias("_sid"), "zone_geo")
    df = lookup_join(star.days, zones, star.days["station_id"] == zones["_sid"], "left")
    df = df.withColumn("_season", C.season(F.col("obs_date")))
    t_h, h_h = N.hundredths(F.col("temperature_max")), N.hundredths(F.col("humidite_moyenne"))
    means = (df.where(F.col("zone_geo").isNotNull()).groupBy("zone_geo", "_season")
             .agg(N.exact_mean_agg(t_h, 1, 5).alias("_mt"), N.exact_mean_agg(h_h, 1, 5).alias("_mh"))
             .withColumnRenamed("zone_geo", "_z").withColumnRenamed("_season", "_s"))
    df = lookup_join(df, means, (df["zone_geo"] == means["_z"]) & (df["_season"] == means["_s"]),
                     "left")
    t, h = F.col("temperature_max"), F.col("humidite_moyenne")
    return df.select(
        "station_id", "obs_date",
        F.coalesce(N.to_decimal(t, 5, 2), F.col("_mt").cast("decimal(5,2)")).alias("temperature_max"),
        F.coalesce(N.to_decimal(h, 5, 2), F.col("_mh").cast("decimal(5,2)")).alias("humidite_moyenne"),
        (t.isNull() & F.col("_mt").isNotNull()).alias("imputed_temp"),
        (h.isNull() & F.col("_mh").isNotNull()).alias("imputed_hum"))


# ----------------------------------------------------------------------------- publishing jobs
#
# These jobs write tables. Each run writes under a fresh folder of the shared
# checkpoint root (``spark.checkpoint.dir``), so runs never collide.


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full batch load into a fresh warehouse; rows written per table."""
    return W.warehouse_load(spark, data_dir, run_folder(spark, "warehouse"))


def warehouse_update(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Load a warehouse as of ``cutoff``, then bring it up to date with all later rows."""
    root = run_folder(spark, "warehouse")
    W.warehouse_load(spark, data_dir, root, until=cutoff or _default_cutoff(Star(spark, data_dir)))
    return U.warehouse_update(spark, data_dir, root)


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, open its tables to SQL by name and profile all of their columns."""
    root = run_folder(spark, "warehouse")
    W.warehouse_load(spark, data_dir, root)
    return CA.profile(spark, CA.open_views(W.Warehouse(spark, root)))


def warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice into the same warehouse and compare every table."""
    return W.warehouse_reload(spark, data_dir, run_folder(spark, "warehouse"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and overwrite the dashboard snapshot (refused on a repeated key)."""
    path = run_folder(spark, "dashboard") + "/mv_dashboard_kpis"
    snap = W.dashboard_refresh(spark, Star(spark, data_dir).dashboard, path)
    return snap.select(*W.REFRESH_COLUMNS)


def dashboard_refresh_concurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard snapshot as a new version and switch readers at once."""
    table = VersionedTable(spark, run_folder(spark, "dashboard") + "/mv_dashboard_kpis")
    snap = W.dashboard_refresh_concurrent(spark, Star(spark, data_dir).dashboard, table)
    return snap.select(*W.REFRESH_COLUMNS)


def _default_cutoff(star: Star, days: int = 30):
    """Default cutoff of the incremental jobs: the last submission minus ``days`` days."""
    last = star.feeds.observations.agg(F.max("submitted_at")).first()[0]
    return last - dt.timedelta(days=days)


def fact_incremental_append(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Store the fact as of ``cutoff``, then append the station-days that arrived after."""
    star = Star(spark, data_dir)
    cutoff = cutoff or _default_cutoff(star)
    path = run_folder(spark, "fact") + "/fait_releves_climatiques"
    obs = star.feeds.observations.where(F.col("submitted_at") <= F.lit(cutoff))
    stored = W._with_month(W._facts_for(star, obs, number=True), "obs_date")
    stored.write.mode("errorifexists").partitionBy("annee", "mois").parquet(path)
    return W.fact_incremental_append(spark, star, path)


def fact_merge_resubmissions(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Store the fact as of ``cutoff``, then merge in all later submissions."""
    star = Star(spark, data_dir)
    cutoff = cutoff or _default_cutoff(star)
    table = VersionedTable(spark, run_folder(spark, "fact") + "/fait_releves_climatiques")
    W.store_facts_as_of(spark, star, cutoff, table)
    return W.fact_merge_resubmissions(spark, star, table)


def kpi_report_pack(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The five standing KPI reports published from one fact snapshot."""
    return W.kpi_report_pack(spark, Star(spark, data_dir), run_folder(spark, "reports"), as_of)


def dimension_load_if_empty(spark: SparkSession, data_dir: str, stored_path: str | None = None
                            ) -> DataFrame:
    """Reuse the stored station table if it has rows, else store the fresh dimension."""
    path = stored_path or (run_folder(spark, "dimensions") + "/dim_station")
    table = VersionedTable(spark, path)
    stored = table.read()
    if stored is None or stored.isEmpty():
        stored = table.publish(Star(spark, data_dir).station_dim)
    return stored.select("id_station", "code_station", "nom_station", "zone_geo")


# ----------------------------------------------------------------------------- exports


def star_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four star tables as CSV folders and check each round trip."""
    return _export_star(spark, data_dir, run_folder(spark, "csv_export"))


def star_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four star tables as CSV folders, then load a warehouse from these alone."""
    folder = run_folder(spark, "csv_export")
    _export_star(spark, data_dir, folder)
    return CL.star_csv_load(spark, folder, run_folder(spark, "warehouse"))


def _export_star(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    star = Star(spark, data_dir)
    tables = [("dim_temps", star.calendar), ("dim_station", star.station_dim),
              ("dim_region", star.region_dim), ("fait_releves_climatiques", star.facts)]
    rows = []
    for name, df in tables:
        path = f"{root}/{name}"
        E.write_csv(df, path)
        back = E.read_csv(spark, path, df.schema)
        if E.round_trip_differences(df, back) != 0:
            raise ValueError(f"CSV round trip of {name} differs from its source")
        rows.append((name, ",".join(df.columns), int(back.count())))
    return spark.createDataFrame(rows, "table_name string, header string, row_count bigint")


def readings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day facts in the legacy readings-feed layout, written as CSV."""
    df = Star(spark, data_dir).report_facts.select(
        F.date_format(F.to_timestamp_ntz(F.col("obs_date").cast("string")),
                      "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        F.col("station_id").alias("st_id"),
        F.col("temperature_max").cast("double").alias("temp_c"),
        F.col("humidite_moyenne").cast("double").alias("hum_pct"),
        F.col("wind_speed_max").cast("double").alias("wind_speed"))
    E.write_csv(df, run_folder(spark, "readings_export"))
    return df


def notifications_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One normalised notification per station-day, written as JSON Lines."""
    n = Star(spark, data_dir).notifications.clean.where(F.col("precip_mm").isNotNull())
    rain = F.col("precip_mm")
    severity = K.rain_severity(rain)
    df = n.select(F.date_format("notif_date", "yyyy-MM-dd").alias("date"), "station_code",
                  "precip_mm", K.rain_type(rain).alias("type_precip"),
                  severity.alias("severity_index"), K.alert_message(severity, rain).alias("alert_msg"))
    E.write_json_lines(df, run_folder(spark, "notifications_export"))
    return df


def station_master_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension in the station-master layout, written as CSV."""
    df = Star(spark, data_dir).station_dim.select(
        F.col("id_station").alias("ID_Station"), F.col("nom_station").alias("Nom_Station"),
        F.col("ville").alias("Ville"), F.col("altitude").alias("Altitude"),
        F.col("zone_geo").alias("Zone_Geo"), F.col("capteur_type").alias("Capteur_Type"))
    E.write_csv(df, run_folder(spark, "station_master_export"))
    return df


def warehouse_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the warehouse tables, mean risk score and heat-flagged station-days."""
    star = Star(spark, data_dir)
    facts = star.report_facts
    tables = {"dim_temps": star.calendar, "dim_station": star.station_dim,
              "dim_region": star.region_dim, "dim_alerte": star.alert_dim,
              "fait_releves_climatiques": facts, "mv_dashboard_kpis": star.dashboard}
    return R.warehouse_stats(tables, facts)


def station_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing observation days inside each station's reporting span."""
    star = Star(spark, data_dir)
    gaps = TS.data_gaps(star.days)
    zones = star.current.select(F.col("station_id").alias("_sid"), "zone_geo")
    out = lookup_join(gaps, zones, gaps["station_id"] == zones["_sid"], "left")
    return out.select("station_id", "zone_geo", "gap_start", "gap_end", "n_missing_days")


def zone_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ET0 and rain totals per zone and their balance."""
    star = Star(spark, data_dir)
    return R.zone_water_balance(star.days, star.current)
