"""Boundary and NULL cases of the KPI rules, labels, text folding and windows.

All inputs are small rows built here; they include NULLs, NaN, sentinels,
duplicates and gaps on purpose.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from aridlake.functions import kpis as K
from aridlake.functions import numeric as N
from aridlake.functions import text as X
from aridlake.operators import dimensions as D
from aridlake.operators import ingest as I
from aridlake.operators import reports as R
from aridlake.operators import timeseries as TS


def _col(spark, values, typ="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def _labels(spark, values, fn, typ="decimal(8,2)"):
    df = _col(spark, values, typ)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_idhc_proxy(spark):
    got = _labels(spark, [Decimal(0), Decimal(2), Decimal(10), Decimal(20), None], K.idhc_proxy)
    assert got == [Decimal("30.00"), Decimal("24.00"), Decimal("0.00"), Decimal("0.00"), None]


def test_scores_worked_example(spark):
    df = spark.createDataFrame([(3500, 2400, 6, 2)], "t long, i long, d int, u int")
    row = df.select(
        K.score_from_k(K.risk_score_k(F.col("t"), F.col("i"), F.col("d"))).alias("etl"),
        K.score_from_k(K.risk_score_linear_k(F.col("t"), F.col("i"), F.col("d"))).alias("lin"),
        K.score_from_k(K.risk_score_alerts_k(F.col("t"), F.col("i"), F.col("u"))).alias("alr"),
    ).first()
    assert (row.etl, row.lin, row.alr) == (Decimal("40.40"), Decimal("45.60"), Decimal("48.90"))


def test_score_null_inputs_and_bounds(spark):
    df = spark.createDataFrame([(None, 2400, 6), (9000, 99999, 99), (-9000, 0, 0)],
                               "t long, i long, d int")
    got = [r[0] for r in df.select(K.score_from_k(
        K.risk_score_k(F.col("t"), F.col("i"), F.col("d")))).collect()]
    assert got == [None, Decimal("100.00"), Decimal("0.00")]


def test_water_stress_uses_unrounded_score(spark):
    ks = [75000, 150000, 225000, 225120, None]  # scores 25, 50, 75, 75.04
    got = _labels(spark, ks, K.water_stress_level, "long")
    assert got == ["Normal", "Modéré", "Élevé", "Critique", None]
    assert _labels(spark, [225120], K.score_from_k, "long") == [Decimal("75.00")]


def test_heat_flag(spark):
    assert _labels(spark, [35.0, 35.04, 35.1, None], K.heat_flag, "double") == \
        [False, True, True, None]


def dec(*values):
    return [None if v is None else Decimal(v) for v in values]


def test_dashboard_labels(spark):
    assert _labels(spark, dec("49.99", "50", "100", "100.01", None), K.idhc_category) == \
        ["Normal", "Modéré", "Modéré", "Critique", "Critique"]
    assert _labels(spark, dec("40", None, "40.01", "45", "45.01"), K.temperature_status) == \
        ["Normal", "Normal", "Alerte", "Alerte", "Extrême"]
    assert _labels(spark, [10, None, 11, 20, 21], K.drought_status, "int") == \
        ["Normal", "Normal", "Sécheresse modérée", "Sécheresse modérée", "Sécheresse sévère"]
    assert _labels(spark, dec("24.99", "25", "50", "75", None), K.risk_category) == \
        ["Faible", "Modéré", "Élevé", "Critique", "Critique"]


def test_alert_priority(spark):
    df = spark.createDataFrame([(40.0, 100.0, 75.0), (None, None, None), (None, 100.01, None)],
                               "t double, i double, s double")
    got = [r[0] for r in df.select(K.alert_priority(F.col("t"), F.col("i"), F.col("s"))).collect()]
    assert got == ["SURVEILLANCE", "SURVEILLANCE", "URGENT"]


def test_rain_severity_type_and_message(spark):
    df = _col(spark, [0.0, 15.0, 30.0, 50.0, 50.1, 17.3, 4.0, None])
    rows = df.select(K.rain_severity(F.col("x")), K.rain_type(F.col("x")),
                     K.alert_message(K.rain_severity(F.col("x")), F.col("x"))).collect()
    assert [r[0] for r in rows] == ["RAS", "RAS", "Jaune", "Orange", "Rouge", "Jaune", "RAS", None]
    assert [r[1] for r in rows][:5] == ["Aucune", "Pluie", "Pluie", "Pluie", "Pluie"]
    assert rows[0][2] == "Alerte RAS: 0mm de pluie"
    assert rows[5][2] == "Alerte Jaune: 17.3mm de pluie"
    assert rows[6][2] == "Alerte RAS: 4.0mm de pluie"


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 10), (1, 0), (2, -10), (2, 0), (3, None)], "g int, h long")
    got = dict(df.groupBy("g").agg(N.exact_mean_agg(F.col("h"), 1, 8)).collect())
    assert got == {1: Decimal("0.1"), 2: Decimal("-0.1"), 3: None}


def test_label_folding(spark):
    df = spark.createDataFrame([(" Pluie", "R.A.S"), ("GRÊLE", " rouge "), ("Grele", "JAUNE "),
                                ("neige", "ras"), ("autre", None)], "t string, s string")
    got = [tuple(r) for r in df.select(X.normalise_precip_type(F.col("t")),
                                       X.normalise_severity(F.col("s"))).collect()]
    assert got == [("Pluie", "RAS"), ("Grêle", "Rouge"), ("Grêle", "Jaune"), ("Neige", "RAS"),
                   (None, None)]


def test_zone_normalisation(spark):
    zones = spark.createDataFrame([(1, "Haouz"), (3, "Souss-Massa"), (6, "Saïss")],
                                  "id_region int, zone_geo string")
    df = spark.createDataFrame([(1, " Haouz"), (2, "Souss Massa"), (3, "Saïss"),
                                (4, "Drâa"), (5, None), (6, "haouz "), (7, "Sai\u0308ss")],
                               "station_id int, zone_geo string")
    got = dict(I.normalise_zone(df, zones).collect())
    assert got == {1: "Haouz", 2: "Souss-Massa", 3: "Saïss", 4: "draa", 5: None, 6: "Haouz",
                   7: "Saïss"}


def test_calendar_parts(spark):
    cal = D.calendar_dimension(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    rows = {r.date_complete: r for r in cal.collect()}
    assert len(rows) == 366
    leap = rows[dt.date(2024, 2, 29)]
    assert (leap.id_temps, leap.semaine_annee, leap.jour_semaine, leap.saison, leap.est_weekend) == \
        (60, 9, "Thursday", "Hiver", False)
    last = rows[dt.date(2024, 12, 30)]
    assert (last.annee, last.semaine_annee) == (2024, 1)
    assert rows[dt.date(2024, 7, 6)].est_weekend and rows[dt.date(2024, 7, 6)].saison == "Eté"


def test_station_names_numbered_within_zone(spark):
    rows = [(10 + i, "Souss-Massa") for i in range(3)] + [(5, "Drâa"), (7, None)]
    cur = spark.createDataFrame(rows, "station_id long, zone_geo string").withColumns({
        c: F.lit(None).cast(t) for c, t in [("ville", "string"), ("altitude", "int"),
                                            ("capteur_type", "string"), ("latitude", "double"),
                                            ("longitude", "double"), ("date_installation", "date"),
                                            ("actif", "boolean")]})
    out = D.station_dimension(cur)
    got = {r.id_station: (r.code_station, r.nom_station) for r in out.clean.collect()}
    assert got[11] == ("STN_SOU_002", "Station Souss-Massa 2")
    assert got[5] == ("STN_DRA_001", "Station Drâa 1")
    assert out.quarantine.count() == 1


def test_station_code_past_999_keeps_digits(spark):
    df = spark.createDataFrame([(1234,)], "n int")
    assert df.select(F.format_string("STN_%s_%03d", F.lit("SOU"), F.col("n"))).first()[0] == \
        "STN_SOU_1234"


def _days(spark, rows):
    return spark.createDataFrame(rows, "station_id long, obs_date date, et0_mm double, "
                                       "precipitations_jour double")


def test_idhc_30day_window(spark):
    d = dt.date
    df = _days(spark, [(1, d(2024, 1, 1), 1.0, 0.0), (1, d(2024, 1, 30), 10.0, 0.0),
                       (1, d(2024, 1, 31), 100.0, 0.0), (1, d(2024, 2, 1), None, 0.0),
                       (2, d(2024, 1, 1), 1.0, 5.0)])
    got = {(r.station_id, r.obs_date): (r.idhc_30j, r.n_days)
           for r in TS.idhc_30day_column(df).collect()}
    assert got[(1, d(2024, 1, 1))] == (Decimal("1.00"), 1)
    assert got[(1, d(2024, 1, 30))] == (Decimal("11.00"), 2)
    assert got[(1, d(2024, 1, 31))] == (Decimal("110.00"), 2)
    assert got[(1, d(2024, 2, 1))] == (Decimal("110.00"), 2)
    assert got[(2, d(2024, 1, 1))] == (Decimal("0.00"), 1)


def test_dry_streak_gaps_and_nulls(spark):
    d = dt.date
    rain = [0.0, 0.0, 4.0, 0.0, None, 0.0, None, 0.0]
    days = [d(2024, 3, 1), d(2024, 3, 2), d(2024, 3, 3), d(2024, 3, 4), None, d(2024, 3, 6),
            d(2024, 3, 7), d(2024, 3, 8)]
    rows = [(1, day, 1.0, r) for day, r in zip(days, rain) if day is not None]
    got = [r.jours_sans_pluie for r in
           TS.dry_streak_column(_days(spark, rows)).orderBy("obs_date").collect()]
    assert got == [1, 2, 0, 1, 1, None, 1]


def test_heatwave_islands(spark):
    d = dt.date
    temps = {1: 41.0, 2: 42.0, 3: 46.0, 5: 41.0, 6: 41.0, 7: 43.0, 8: 39.0}
    df = spark.createDataFrame([(1, d(2024, 7, k), v) for k, v in temps.items()],
                               "station_id long, obs_date date, temperature_max double")
    out = TS.episodes(df, F.col("temperature_max") > 40, 3,
                      {"peak": F.max("temperature_max")}).orderBy("start_date").collect()
    assert [(r.start_date.day, r.end_date.day, r.n_days, r.peak) for r in out] == \
        [(1, 3, 3, 46.0), (5, 7, 3, 43.0)]


def _facts_with_station(spark, rows):
    return spark.createDataFrame(rows, "zone_geo string, nom_station string, ville string, "
                                       "obs_date date, idhc_30j decimal(8,2), "
                                       "temperature_max decimal(5,2), jours_sans_pluie int")


def test_idhc_by_zone_example(spark):
    d = dt.date(2024, 5, 1)
    rows = [("Z", "S", "V", d, None if v is None else Decimal(v), Decimal(20), 1)
            for v in ["10", "50", "101", None]]
    out = R.idhc_by_zone(_facts_with_station(spark, rows), d).first()
    assert (out.idhc_moyen, out.normal, out.modere, out.critique, out.total_stations) == \
        (Decimal("53.7"), 1, 1, 1, 4)


def test_extreme_heat_example(spark):
    d = dt.date(2024, 5, 1)
    rows = [("Z", "A", "V", d, Decimal(1), Decimal(t), 1) for t in ["40", "41", "46"]]
    rows += [("Z", "B", "V", d, Decimal(1), Decimal("40"), 1)]
    out = R.extreme_heat(_facts_with_station(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.nom_station, r.record_chaleur, r.jours_alerte, r.jours_extreme, r.moyenne) == \
        ("A", Decimal("46.00"), 2, 1, Decimal("42.3"))


def test_readings_ingest_dedup_and_quarantine(spark):
    t = dt.datetime(2024, 6, 1, 10, 0)
    r1, r2 = dt.datetime(2024, 6, 1, 10, 5), dt.datetime(2024, 6, 2, 9, 0)
    nan = float("nan")
    rows = [
        (1, t, 20.0, 50.0, 3.0, r1, "a"), (1, t, 20.0, 50.0, 3.0, r1, "a"),  # exact re-send
        (1, t, 21.0, 50.0, 3.0, r2, "b"),                                  # later revision
        (2, t, nan, 101.0, -1.0, r1, "a"), (2, t, 999.9, 40.0, 2.0, r1, "a"),  # tie after cleaning
        (1, None, 20.0, 50.0, 3.0, r1, "a"), (99, t, 20.0, 50.0, 3.0, r1, "a"),
    ]
    schema = "st_id long, reading_ts timestamp_ntz, temp_c double, hum_pct double, " \
             "wind_speed double, received_at timestamp_ntz, source_file string"
    feed = spark.createDataFrame(rows, schema)
    registry = spark.createDataFrame([(1,), (2,)], "station_id long")
    out = I.readings_ingest(feed, registry)
    got = {r.st_id: (r.temp_c, r.hum_pct, r.wind_speed, r.source_file) for r in out.clean.collect()}
    assert got == {1: (21.0, 50.0, 3.0, "b"), 2: (None, 40.0, 2.0, "a")}
    reasons = sorted(r.reason for r in out.quarantine.collect())
    assert reasons == ["null_reading_ts", "unknown_station"]
    again = I.readings_ingest(feed.repartition(5), registry).clean
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.clean.collect()))


def test_observation_cleaning_rules(spark):
    d = dt.date(2024, 6, 1)
    s1, s2 = dt.datetime(2024, 6, 2), dt.datetime(2024, 6, 20)
    nan = float("nan")
    cols = "station_id long, obs_date date, temperature_max double, temperature_min double, " \
           "temperature_moy double, humidite_moyenne double, precipitations_jour double, " \
           "wind_speed_max double, radiation_solaire double, et0_mm double, " \
           "qualite_donnee string, source_donnee string, submitted_at timestamp_ntz"
    rows = [
        (1, d, 30.0, 20.0, 19.0, 100.01, -1.0, 3.0, None, 4.0, "bonne ", "x", s1),  # broken order
        (2, d, 30.0, 20.0, 25.0, nan, 2.0, 3.0, 100.0, 4.0, "Excellente", "x", s1),
        (2, d, -999.0, 20.0, 25.0, 50.0, 0.0, 3.0, 100.0, 4.0, "faible", "y", s2),  # resubmission
    ]
    obs = spark.createDataFrame(rows, cols)
    registry = spark.createDataFrame([(1,), (2,)], "station_id long")
    got = {r.station_id: r for r in I.observations_ingest(obs, registry).clean.collect()}
    one, two = got[1], got[2]
    assert (one.temperature_max, one.temperature_min, one.temperature_moy) == (None, None, None)
    assert (one.humidite_moyenne, one.precipitations_jour, one.qualite_donnee) == (None, None, "Bonne")
    assert (two.temperature_max, two.temperature_min, two.source_donnee, two.n_submissions) == \
        (None, 20.0, "y", 2)


def test_conform_schema_reports_failed_casts(spark):
    from pyspark.sql import types as T

    from aridlake.sources.feeds import conform_schema
    df = spark.createDataFrame([(12.345, "a"), (123456.7, "b"), (None, "c")], "x double, y string")
    schema = T.StructType([T.StructField("y", T.StringType()), T.StructField("x", T.DecimalType(5, 2)),
                           T.StructField("z", T.IntegerType())])
    conformed, failures = conform_schema(df, schema)
    assert conformed.columns == ["y", "x", "z"]
    assert [r.x for r in conformed.orderBy("y").collect()] == [Decimal("12.35"), None, None]
    assert [(r.column_name, r.value) for r in failures.collect()] == [("x", "123456.7")]


def test_zone_from_code_one_station_per_zone(spark):
    cur = spark.createDataFrame([(1, " stn-hao-1 "), (5, "STN_HAO_5"), (2, "STN_GHA_2"),
                                 (3, "AGR-3"), (4, "STN_SOU_4")], "station_id long, code_station string")
    all_rows = {r.station_id: r.zone_geo for r in D.zone_from_station_code(cur).collect()}
    assert all_rows == {1: "Haouz", 5: "Haouz", 2: "Gharb", 4: "Souss-Massa"}
    one = {r.zone_geo: r.station_id for r in D.zone_from_station_code(cur, True).collect()}
    assert one == {"Haouz": 5, "Gharb": 2, "Souss-Massa": 4}
