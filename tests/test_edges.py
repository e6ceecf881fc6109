"""Empty feeds, accents, exports of odd text and failed refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aridlake.functions.text import fold, strip_accents
from aridlake.operators.dimensions import calendar_dimension
from aridlake.plans import jobs
from aridlake.plans.tables import merge_stations
from aridlake.plans.warehouse import dashboard_refresh
from aridlake.session import run_folder
from aridlake.sources.exports import read_csv, round_trip_differences, write_csv


def test_accents_of_both_cases_fold(spark):
    row = spark.range(1).select(fold(F.lit("Ḥaouz")), strip_accents(F.lit("Éghris")), strip_accents(F.lit("éß"))).first()
    assert tuple(row) == ("haouz", "Eghris", "eß")


def test_calendar_without_dates_is_empty(spark):
    assert calendar_dimension(spark, None, None).count() == 0


def test_reports_on_an_empty_observation_feed(spark, sf0001):
    folder = run_folder(spark, "empty_feed")
    for name in ("daily_observations", "station_registry", "rain_notifications", "zone_regions", "hourly_readings"):
        feed = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (feed.limit(0) if name == "daily_observations" else feed).write.parquet(f"{folder}/{name}.parquet")
    assert jobs.integrity_report(spark, folder).count() == 1
    assert jobs.warehouse_stats(spark, folder).count() >= 1


def test_csv_keeps_odd_text(spark):
    rows = [(1, ""), (2, None), (3, "  spaces  "), (4, "line\nbreak"), (5, 'say "hi", \\ok'), (6, '""')]
    df = spark.createDataFrame(rows, "id int, text string")
    path = run_folder(spark, "csv_text")
    write_csv(df, path)
    assert round_trip_differences(df, read_csv(spark, path, df.schema)) == 0


def test_corrected_station_wins_a_tie(spark):
    when = dt.datetime(2025, 1, 1)
    path = run_folder(spark, "stations")
    schema = "station_id long, zone_geo string, updated_at timestamp_ntz, n_versions long"
    merge_stations(spark.createDataFrame([(1, "tafilalet", when, 1)], schema), path)
    merged = merge_stations(spark.createDataFrame([(1, "Tafilalet", when, 1)], schema), path)
    assert [r.zone_geo for r in merged.collect()] == ["Tafilalet"]


def test_failed_refresh_keeps_the_snapshot(spark, sf0001):
    dashboard = jobs.dashboard_kpis(spark, sf0001)
    path = run_folder(spark, "snapshot")
    before = dashboard_refresh(spark, dashboard, path).count()
    broken = dashboard.withColumn("nom_station", F.raise_error(F.lit("disk full")).cast("string"))
    with pytest.raises(Exception, match="disk full"):
        dashboard_refresh(spark, broken, path).count()
    repeated = dashboard.unionByName(dashboard)
    assert before > 0 and dashboard_refresh(spark, repeated, path).count() == before
