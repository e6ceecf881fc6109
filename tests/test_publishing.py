"""Warehouse publication: idempotent reload, refusals, atomic switches, incremental loads."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from aridlake.operators import dimensions as D
from aridlake.operators import reports as R
from aridlake.plans import warehouse as W
from aridlake.plans.star import Star
from aridlake.schemas import FEEDS
from aridlake.session import shared_root
from aridlake.sources import exports as E
from aridlake.sources.storage import VersionedTable


def _folder(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_reload_is_idempotent(spark, sf0001):
    out = {r.table_name: r for r in W.warehouse_reload(spark, sf0001, _folder(spark, "wh")).collect()}
    assert set(out) == set(W.TABLES)
    assert all(r.same and r.row_count == r.row_count_second for r in out.values())
    assert out["dim_alerte"].row_count == 5


def test_load_counts_match_the_jobs(spark, sf0001):
    star = Star(spark, sf0001)
    got = {r.table_name: r.row_count for r in
           W.warehouse_load(spark, sf0001, _folder(spark, "wh")).collect()}
    assert got["fait_releves_climatiques"] == star.facts.count()
    assert got["mv_dashboard_kpis"] == star.dashboard.count()
    assert got["dim_temps"] == star.calendar.count()


def test_versioned_table_switches_only_after_validation(spark):
    table = VersionedTable(spark, _folder(spark, "versioned"))
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    table.publish(first)

    def refuse(_df):
        raise W.LoadRefused("no")

    with pytest.raises(W.LoadRefused):
        table.publish(spark.createDataFrame([(2, "b")], "k int, v string"), validate=refuse)
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    table.publish(spark.createDataFrame([(3, "c")], "k int, v string"))
    assert [tuple(r) for r in table.read().collect()] == [(3, "c")]


def test_refresh_refuses_repeated_dashboard_key(spark, sf0001):
    dash = Star(spark, sf0001).dashboard
    path = _folder(spark, "dash") + "/mv"
    first = W.dashboard_refresh(spark, dash, path)
    n = first.count()
    again = W.dashboard_refresh(spark, dash.unionByName(dash.limit(1)), path)
    assert again.count() == n
    table = VersionedTable(spark, _folder(spark, "dash2"))
    assert W.dashboard_refresh_concurrent(spark, dash, table).count() == n
    kept = W.dashboard_refresh_concurrent(spark, dash.unionByName(dash.limit(1)), table)
    assert kept.count() == n


def test_incremental_append_twice_adds_nothing(spark, sf001):
    star = Star(spark, sf001)
    cutoff = star.feeds.observations.agg(F.max("submitted_at")).first()[0].replace(day=1)
    path = _folder(spark, "fact") + "/fact"
    obs = star.feeds.observations.where(F.col("submitted_at") <= F.lit(cutoff))
    W._with_month(W._facts_for(star, obs, number=True), "obs_date") \
        .write.partitionBy("annee", "mois").parquet(path)
    added = W.fact_incremental_append(spark, star, path).collect()
    assert len(added) > 0
    ids = sorted(r.id_releve for r in added)
    assert ids == list(range(ids[0], ids[0] + len(ids)))
    assert W.fact_incremental_append(spark, star, path).count() == 0
    stored = spark.read.parquet(path)
    assert stored.count() == star.facts.count()
    assert stored.select("station_id", "obs_date").distinct().count() == stored.count()


def test_merge_makes_stored_fact_equal_full_rebuild(spark, sf001):
    star = Star(spark, sf001)
    cutoff = star.feeds.observations.agg(F.max("submitted_at")).first()[0].replace(day=1)
    table = VersionedTable(spark, _folder(spark, "merge"))
    W.store_facts_as_of(spark, star, cutoff, table)
    changes = W.fact_merge_resubmissions(spark, star, table)
    assert changes.count() > 0
    cols = [c for c in W.MERGE_COMPARED] + ["station_id", "obs_date"]
    merged = table.read().select(*cols)
    full = star.facts.select(*cols)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_csv_round_trip_is_exact(spark, sf0001):
    star = Star(spark, sf0001)
    for df in [star.calendar, star.station_dim, star.facts]:
        path = _folder(spark, "csv")
        E.write_csv(df, path)
        assert E.round_trip_differences(df, E.read_csv(spark, path, df.schema)) == 0


def test_reingest_leaves_table_unchanged(spark, sf0001):
    from aridlake.plans.tables import publish_ingest
    star = Star(spark, sf0001)
    path = _folder(spark, "readings")
    first = publish_ingest(spark, star.readings, path, "reading_ts", "reading_date")
    rows = sorted(map(tuple, first.collect()))
    second = publish_ingest(spark, star.readings, path, "reading_ts", "reading_date")
    assert sorted(map(tuple, second.collect())) == rows
    assert spark.read.parquet(path + "_quarantine").count() > 0


def test_station_merge_is_idempotent_and_latest_wins(spark, sf0001):
    from aridlake.plans.tables import merge_stations
    current = Star(spark, sf0001).current
    path = _folder(spark, "stations")
    older = current.withColumn("updated_at", F.col("updated_at") - F.expr("INTERVAL 1 DAY")) \
        .withColumn("ville", F.lit("old"))
    merge_stations(older.where(F.col("station_id") % 2 == 0), path)
    merged = merge_stations(current, path)
    again = merge_stations(current, path)
    assert merged.count() == current.count() == again.count()
    assert merged.where(F.col("ville") == "old").count() == 0
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_notification_feed_json_array_and_lines(spark, sf0001):
    import json
    import os

    from aridlake.operators.ingest import notifications_ingest
    from aridlake.sources.feeds import read_json_feed
    raw = Star(spark, sf0001).feeds.notifications
    rows = [r.asDict() for r in raw.collect()]
    for r in rows:
        r["notif_date"] = r["notif_date"].isoformat() if r["notif_date"] else None
        r["issued_at"] = r["issued_at"].isoformat()
    folder = _folder(spark, "json")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    with open(os.path.join(local, "array.json"), "w", encoding="utf-8") as f:
        json.dump(rows, f, ensure_ascii=False, indent=2)
    os.makedirs(os.path.join(local, "lines"))
    with open(os.path.join(local, "lines", "part.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(r, ensure_ascii=False) for r in rows))
    registry = Star(spark, sf0001).feeds.registry
    expect = sorted(map(tuple, notifications_ingest(raw, registry).clean.collect()))
    for df in [read_json_feed(spark, os.path.join(local, "array.json"), "rain_notifications", True),
               read_json_feed(spark, os.path.join(local, "lines"), "rain_notifications")]:
        assert df.count() == raw.count()
        got = sorted(map(tuple, notifications_ingest(df, registry).clean.collect()))
        assert got == expect


def test_foreign_key_and_unique_checks_catch_planted_rows(spark):
    facts = spark.createDataFrame([(1, 10), (2, 11), (2, 11), (3, None)], "station_id int, id_temps int")
    cal = spark.createDataFrame([(10,)], "id_temps int")
    assert W.check_foreign_key(facts, "id_temps", cal, "id_temps") == 2
    assert W.check_unique(facts, ["station_id", "id_temps"]) == 1
    assert W.check_unique(facts.distinct(), ["station_id", "id_temps"]) == 0


def test_report_pack_writes_each_report(spark, sf0001):
    star = Star(spark, sf0001)
    root = _folder(spark, "pack")
    out = {r.report: r.row_count for r in W.kpi_report_pack(spark, star, root).collect()}
    assert set(out) == set(W.REPORTS)
    for name, n in out.items():
        assert VersionedTable(spark, f"{root}/report_{name}").read().count() == n
    assert out["extreme_heat"] == R.extreme_heat(star.facts_with_station).count()


def test_json_lines_export_keeps_text_unescaped(spark, sf0001):
    import glob
    import json
    import os

    from aridlake.functions import kpis as K
    folder = _folder(spark, "jsonl")
    df = spark.createDataFrame([("2024-05-01", 1, 17.3, "Grêle")],
                               "date string, station_code long, precip_mm double, type_precip string")
    df = df.withColumn("alert_msg", K.alert_message(K.rain_severity(F.col("precip_mm")),
                                                    F.col("precip_mm")))
    E.write_json_lines(df, folder)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    lines = [ln for f in glob.glob(os.path.join(local, "part-*")) for ln in open(f, encoding="utf-8")]
    assert len(lines) == 1 and "Grêle" in lines[0]
    rec = json.loads(lines[0])
    assert rec == {"date": "2024-05-01", "station_code": 1, "precip_mm": 17.3, "type_precip": "Grêle",
                   "alert_msg": "Alerte Jaune: 17.3mm de pluie"}


def test_csv_table_with_reordered_columns_binds_by_name(spark, sf0001):
    import os

    region = Star(spark, sf0001).region_dim
    folder = _folder(spark, "region_csv")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    rows = region.collect()
    order = ["zone_geo", "region_admin", "superficie_ha", "id_region", "population",
             "principal_culture", "risque_secheresse"]
    with open(os.path.join(local, "dim_region.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(",".join(order) + "\r\n")
        for r in rows:
            f.write(",".join("" if r[c] is None else str(r[c]) for c in order) + "\r\n")
    back, failures = E.read_csv_table(spark, folder, region.schema)
    assert failures.count() == 0
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows))


def test_append_load_caps_file_size(spark):
    import glob
    import os

    from pyspark.sql import functions as F2
    folder = _folder(spark, "append")
    df = spark.range(0, 12000).select(F2.col("id"))
    E.append_load(df.coalesce(1), folder, batch_rows=5000)
    E.append_load(df.coalesce(1), folder, batch_rows=5000)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    assert len(glob.glob(os.path.join(local, "part-*"))) == 6
    assert spark.read.parquet(folder).count() == 24000


def test_refused_load_changes_no_table_and_logs_why(spark, sf0001, monkeypatch):
    root = _folder(spark, "refused")
    W.warehouse_load(spark, sf0001, root)
    wh = W.Warehouse(spark, root)
    before = wh.state()
    monkeypatch.setattr(W.R, "dashboard_kpis", lambda facts, *_: wh.read("mv_dashboard_kpis").unionByName(
        wh.read("mv_dashboard_kpis")))
    with pytest.raises(W.LoadRefused):
        W.warehouse_load(spark, sf0001, root)
    assert wh.state() == before
    log = spark.read.parquet(f"{root}/audit_log")
    assert log.where("table_name = 'mv_dashboard_kpis' and rule like 'repeated%'").count() == 1


def test_audit_reports_measures_too_large_for_the_fact(spark):
    kept = spark.createDataFrame([(1, 12345.0, 5.0, 99999.0), (2, 9999.9, 10000.0, None)],
                                 "station_id int, precipitations_jour double, wind_speed_max double, radiation_solaire double")
    found = W.Q.overflow_violations(kept.selectExpr("*", "date'2024-01-01' obs_date")).collect()
    assert {(r.station_id, r.rule, r.value) for r in found} == {
        (1, "precip_overflow", "12345.0"), (2, "wind_overflow", "10000.0")}


def test_audit_log_keeps_earlier_runs(spark, sf0001):
    root = _folder(spark, "audit")
    first = W.audit_log(spark, sf0001, root)
    n = first.count()
    assert n == first.dropDuplicates(["table_name", "station_id", "obs_date", "rule"]).count() > 0
    assert W.audit_log(spark, sf0001, root).count() == n == first.count()


def test_calendar_and_alert_rules(spark):
    calendar = D.calendar_dimension(spark, dt.date(1999, 12, 31), dt.date(2000, 1, 2))
    assert [tuple(r) for r in W.Q.calendar_violations(calendar).collect()] == [
        (dt.date(1999, 12, 31), "annee_range", "1999")]
    alerts = D.alert_dimension(spark)
    assert W.Q.alert_violations(alerts).count() == 0
    odd = alerts.limit(1).withColumns({"niveau_urgence": F.lit(4), "code_couleur": F.lit("BLUE")})
    assert {r.rule for r in W.Q.alert_violations(odd).collect()} == {"code_couleur_list", "niveau_urgence_range"}


def test_a_grade_that_changes_alone_is_stored_but_not_returned(spark):
    # Made up: one station with two days, each submitted again later; one new grade, one new rain.
    day, first, later = dt.date(2024, 5, 1), dt.datetime(2024, 5, 3), dt.datetime(2024, 6, 3)
    row = lambda d, rain, grade, at: (1, day + dt.timedelta(days=d), 30.0, 10.0, 20.0, 50.0, rain, 5.0, None, 4.0, grade, "s", at)
    rows = [row(0, 0.0, "Bonne", first), row(1, 0.0, "Bonne", first), row(0, 0.0, "Faible", later), row(1, 3.0, "Bonne", later)]
    station = (1, "STN", "n", "v", "Haouz", 1, "Digital", 30.0, -5.0, None, True, first)
    feeds = {"daily_observations": rows, "station_registry": [station], "rain_notifications": [],
             "zone_regions": [(1, "Haouz", "r", 1.0, 1, "c", "Faible")]}
    folder = _folder(spark, "feeds")
    for name, content in feeds.items():
        spark.createDataFrame(content, FEEDS[name]).write.parquet(f"{folder}/{name}.parquet")
    star, table = Star(spark, folder), VersionedTable(spark, _folder(spark, "fact"))
    W.store_facts_as_of(spark, star, first, table)
    changes = W.fact_merge_resubmissions(spark, star, table).collect()
    assert [(r.obs_date.day, r.op, float(r.precipitations_jour)) for r in changes] == [(2, "update", 3.0)]
    assert {r.obs_date.day: r.qualite_donnee for r in table.read().collect()} == {1: "Faible", 2: "Bonne"}
