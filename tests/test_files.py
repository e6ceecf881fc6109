"""Loading the warehouse from CSV files and ingesting landed source files."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from aridlake.plans import csv_load, jobs
from aridlake.plans.landing import ingest_landing_files
from aridlake.plans.star import Star
from aridlake.plans.tables import gather
from aridlake.plans.warehouse import Warehouse
from aridlake.schemas import STAR_TABLES
from aridlake.session import shared_root


def _folder(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _write(folder, name, text):
    local = folder.removeprefix("file:")
    os.makedirs(os.path.join(local, os.path.dirname(name)), exist_ok=True)
    with open(os.path.join(local, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


# Made up for the test: two files with different column orders, odd texts and broken rows.
CALENDAR = "date_complete,id_temps\n2024-01-01,1\n2024-01-02,2\n2024-01-02,5\n"
REGIONS = 'zone_geo,id_region,region_admin\n"Ha""ouz",1," a, b "\nGharb,2,""\nGharb,3,x\nSaïss,4,\n'
STATIONS = ("id_station,code_station,nom_station,actif\n10,STN_1,\"two\nlines\",True\n11,STN_1,again,False\n",
            "﻿actif,nom_station,code_station,id_station\nFalse,é,STN_2,12\n,x,STN_3,many\n")
FACTS = ("id_releve,id_temps,station_id,id_region,obs_date,temperature_max,idhc_30j,score_risque\n"
         "1,1,10,1,2024-01-01,20.50,0.00,\n2,1,11,1,2024-01-01,,,\n3,5,12,9,2024-01-02,61.00,,101\n4,2,12,4,2024-01-02,,,1e2\n")


def test_csv_load_binds_by_header_and_rejects_with_a_reason(spark):
    folder, root = _folder(spark, "csv"), _folder(spark, "wh")
    _write(folder, "dim_temps/a.csv", CALENDAR)
    _write(folder, "dim_region/a.csv", REGIONS)
    _write(folder, "dim_station/a.csv", STATIONS[0])
    _write(folder, "dim_station/b.csv", STATIONS[1])
    _write(folder, "fait_releves_climatiques/a.csv", FACTS)
    counts = {r.table_name: (r.n_read, r.n_loaded, r.n_rejected) for r in csv_load.star_csv_load(spark, folder, root).collect()}
    assert counts == {"dim_temps": (3, 2, 1), "dim_region": (4, 3, 1), "dim_station": (4, 2, 2),
                      "fait_releves_climatiques": (4, 2, 2)}
    wh = Warehouse(spark, root)
    assert {(r.id_region, r.zone_geo, r.region_admin) for r in wh.read("dim_region").collect()} == {
        (1, 'Ha"ouz', " a, b "), (2, "Gharb", ""), (4, "Saïss", None)}
    assert {(r.id_station, r.nom_station, r.actif) for r in wh.read("dim_station").collect()} == {
        (10, "two\nlines", True), (12, "é", False)}
    assert {r.id_releve for r in wh.read("fait_releves_climatiques").collect()} == {1, 4}
    rules = {(r.row_key, r.rule) for r in spark.read.parquet(f"{root}/audit_log").where(
        "table_name = 'fait_releves_climatiques'").collect()}
    assert rules == {("2", "unknown_station_id"), ("3", "unknown_id_temps"), ("3", "unknown_id_region"),
                     ("3", "temp_range"), ("3", "score_range")}


def test_loaded_tables_equal_the_exported_ones(spark, odd):
    folder, root = _folder(spark, "csv"), _folder(spark, "wh")
    jobs._export_star(spark, odd, folder)
    counts = {r.table_name: r for r in csv_load.star_csv_load(spark, folder, root).collect()}
    star, wh = Star(spark, odd), Warehouse(spark, root)
    assert {n: s.simpleString() for n, s in STAR_TABLES.items()} == {
        n: df.schema.simpleString() for n, df in [("dim_temps", star.calendar), ("dim_region", star.region_dim),
                                                  ("dim_station", star.station_dim),
                                                  ("fait_releves_climatiques", star.report_facts)]}
    for name, df in [("dim_temps", star.calendar), ("dim_region", star.region_dim), ("dim_station", star.station_dim)]:
        loaded = wh.read(name)
        assert loaded.exceptAll(df).count() == 0 and df.count() - loaded.count() == counts[name].n_rejected
    columns = [c for c in star.report_facts.columns if c != "id_releve"]
    facts = wh.read("fait_releves_climatiques").select(columns)
    assert facts.count() > 0 and facts.exceptAll(star.report_facts.select(columns)).count() == 0


def test_every_landed_row_is_accounted_for(spark):
    # Made up: one reading sent twice, revised a day later, one without a time, one of an unknown station.
    head = "st_id,timestamp,temp_c,hum_pct,wind_speed,received_at,source_file\n"
    rows = ['1,2024-05-01 10:00:00.000001,20.1,,,2024-05-01 10:05:00,"a,\n b"', '1,2024-05-01 10:00:00.000001,20.1,,,2024-05-01 10:05:00,"a,\n b"',
            "1,2024-05-01 10:00:00.000001,21.5,50,,2024-05-02 00:00:00.5,", '1,,1,,,2024-05-02 01:00:00,""',
            "7,2024-05-01 10:00:00,1,,,2024-05-01 10:05:00,c"]
    notes = [{"date": "2024-05-01", "station_code": 1, "precip_mm": 0.1, "type_precip": "pluie ", "alert_msg": 'é "\n',
              "severity_index": None, "issued_at": "2024-05-01 09:00:00.25"}]
    registry = spark.createDataFrame([(1,)], "station_id bigint")
    found = []
    for files in ([rows], [rows[3:], rows[:1], rows[1:3]]):
        landing, root = _folder(spark, "landing"), _folder(spark, "clean")
        for i, part in enumerate(files):
            _write(landing, f"hourly_readings/day={i}/f.csv", head + "\n".join(part) + "\n")
        _write(landing, "rain_notifications/x/f.json", json.dumps(notes, indent=1, ensure_ascii=False))
        ledger = sorted(map(tuple, ingest_landing_files(spark, landing, registry, root).collect()))
        assert sorted(map(tuple, ingest_landing_files(spark, landing, registry, root).collect())) == ledger
        readings = spark.read.parquet(f"{root}/releves_meteo").drop("period").collect()
        note = spark.read.parquet(f"{root}/notifications").first()
        assert (note.alert_msg, note.type_precip, note.precip_mm, note.issued_at.microsecond) == ('é "\n', "Pluie", 0.1, 250000)
        found.append((ledger, [tuple(r) for r in readings]))
    assert found[0] == found[1]
    assert found[0][0] == [("notifications", dt.date(2024, 5, 1), 1, 1, 0, 0), ("releves_meteo", dt.date(2024, 5, 1), 3, 0, 2, 1),
                           ("releves_meteo", dt.date(2024, 5, 2), 2, 1, 0, 1)]
    assert found[0][1] == [(1, dt.datetime(2024, 5, 1, 10, 0, 0, 1), 21.5, 50.0, None, dt.datetime(2024, 5, 2, 0, 0, 0, 500000), None)]


def test_landed_files_are_parsed_once(spark):
    # Made up: one reading and its revision, and a notification.
    head = "st_id,timestamp,temp_c,hum_pct,wind_speed,received_at,source_file\n"
    row = "1,2024-05-01 10:00:00,{},,,2024-05-0{} 10:05:00,a\n"
    landing, root = _folder(spark, "landing"), _folder(spark, "clean")
    _write(landing, "hourly_readings/f.csv", head + row.format(20, 1) + row.format(21, 2))
    _write(landing, "rain_notifications/f.json", '[{"date": "2024-05-01", "station_code": 1, "issued_at": "2024-05-01 09:00:00"}]')
    ledger = ingest_landing_files(spark, landing, spark.createDataFrame([(1,)], "station_id bigint"), root)
    _write(landing, "hourly_readings/f.csv", head)
    assert sorted(map(tuple, ledger.collect())) == [
        ("notifications", dt.date(2024, 5, 1), 1, 1, 0, 0), ("releves_meteo", dt.date(2024, 5, 1), 1, 0, 1, 0),
        ("releves_meteo", dt.date(2024, 5, 2), 1, 1, 0, 0)]


def test_large_dates_are_spread_and_versions_stay_together(spark):
    rows = spark.range(600).selectExpr("if(id < 500, date'2024-05-01', if(id < 590, date'2024-05-02', null)) as day", "id div 2 as k")
    found = gather(rows, "day", ["k"], 100).withColumn("task", F.spark_partition_id())
    parts = {r.day: (r.parts, r.n) for r in found.groupBy("day").agg(
        F.countDistinct("_part").alias("parts"), F.count("*").alias("n")).collect()}
    assert parts == {dt.date(2024, 5, 1): (5, 500), dt.date(2024, 5, 2): (1, 90), None: (1, 10)}
    assert found.groupBy("day", "k").agg(F.countDistinct("task").alias("n")).where("n > 1").isEmpty()
