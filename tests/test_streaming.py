"""Streaming jobs: landed files in several micro-batches give the batch answer."""

from __future__ import annotations

import datetime as dt
import uuid

from aridlake.operators import ingest as I
from aridlake.operators import readings as RD
from aridlake.session import shared_root
from aridlake.sources.table_set import TableSet
from aridlake.streaming import feeds as S
from aridlake.streaming import silence

SCHEMA = ("st_id long, reading_ts timestamp_ntz, temp_c double, hum_pct double, "
          "wind_speed double, received_at timestamp_ntz, source_file string")


def _rows():
    t0 = dt.datetime(2024, 7, 1, 0, 0)
    h = dt.timedelta(hours=1)
    first = [(1, t0 + k * h, 30.0 + k, 40.0, 5.0, t0 + k * h, "f1") for k in range(12)]
    first += [(2, t0 + k * h, 41.0, 20.0, 5.0, t0 + k * h, "f1") for k in range(3)]
    first += [(9, t0, 20.0, 20.0, 1.0, t0, "f1"), (1, None, 1.0, 1.0, 1.0, t0, "f1")]
    # second file: a late revision, an exact re-send and a reading of the next day
    late = t0 + dt.timedelta(days=3)
    second = [(2, t0, 35.0, 20.0, 5.0, late, "f2"), (2, t0, 35.0, 20.0, 5.0, late, "f2"),
              (1, t0 + 30 * h, 46.0, 10.0, 2.0, late, "f2")]
    return first, second


def _land(spark, parts):
    root = f"{shared_root(spark)}/tests/landing-{uuid.uuid4().hex}"
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/part{i}")
    return root


def test_stream_rollup_and_alerts_equal_batch(spark):
    first, second = _rows()
    registry = spark.createDataFrame([(1,), (2,)], "station_id long")
    landing = _land(spark, [first, second])
    state = f"{shared_root(spark)}/tests/state-{uuid.uuid4().hex}"
    batch = I.readings_ingest(spark.createDataFrame(first + second, SCHEMA), registry).clean

    rollup = S.readings_daily_rollup(spark, landing, registry, state, max_files=1)
    expect = RD.daily_rollup(batch).select(*rollup.columns)
    assert rollup.exceptAll(expect).count() == 0 and expect.exceptAll(rollup).count() == 0

    alerts = S.readings_heat_alerts(spark, landing, registry, state + "-alerts", max_files=1)
    expect = RD.heat_alerts(batch).select(*alerts.columns)
    assert alerts.exceptAll(expect).count() == 0 and expect.exceptAll(alerts).count() == 0

    latest = S.readings_latest_per_station(spark, landing, registry, state + "-latest", max_files=1)
    expect = RD.latest_per_station(batch).select(*latest.columns)
    assert latest.exceptAll(expect).count() == 0 and expect.exceptAll(latest).count() == 0


def test_stream_restart_does_not_double_count(spark):
    first, second = _rows()
    registry = spark.createDataFrame([(1,), (2,)], "station_id long")
    landing = _land(spark, [first])
    state = f"{shared_root(spark)}/tests/state-{uuid.uuid4().hex}"
    S.readings_daily_rollup(spark, landing, registry, state, max_files=1)
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(f"{landing}/part1")
    again = S.readings_daily_rollup(spark, landing, registry, state, max_files=1)
    batch = I.readings_ingest(spark.createDataFrame(first + second, SCHEMA), registry).clean
    expect = RD.daily_rollup(batch).select(*again.columns)
    assert again.exceptAll(expect).count() == 0 and expect.exceptAll(again).count() == 0


def test_heat_alert_is_logged_once_even_after_it_was_taken_back(spark):
    hot, late = dt.datetime(2024, 7, 1, 12), dt.timedelta(hours=1)
    steps = [(hot, 41.0, hot), (hot, 35.0, hot + late), (hot + late, 42.0, hot + 2 * late)]
    registry = spark.createDataFrame([(1,)], "station_id long")
    landing, state = _land(spark, []), f"{shared_root(spark)}/tests/state-{uuid.uuid4().hex}"
    for i, (at, temp, received) in enumerate(steps):
        spark.createDataFrame([(1, at, temp, 20.0, 5.0, received, "f")], SCHEMA).write.parquet(f"{landing}/part{i}")
        alerts = S.readings_heat_alerts(spark, landing, registry, state).collect()
        assert len(alerts) == (i != 1)
    assert alerts[0].first_ts == hot + late
    assert [r.batch_id for r in spark.read.parquet(f"{state}/heat_alert_events").collect()] == [0]


def test_silence_alarms_are_raised_once_and_withdrawn(spark):
    start, hour = dt.datetime(2024, 7, 1), dt.timedelta(hours=1)
    row = lambda station, h: (station, start + h * hour, 20.0, 1.0, 1.0, start + h * hour, "f")
    registry = spark.createDataFrame([(1,), (2,), (3,)], "station_id long")
    parts = [[row(1, 0), row(1, 24), row(2, 0), row(7, 900)], [row(1, 49), row(1, 49)], [row(1, 30), row(2, 10), row(3, 70)],
             [row(1, 49), row(2, 70), (3, None, 1.0, 1.0, 1.0, start, "f")]]
    at = lambda h: start + h * hour
    expected = [
        [], [(1, at(24), at(48), at(49)), (2, at(0), at(24), None)], [(2, at(10), at(34), None)], [(2, at(10), at(34), at(70))]]
    landing, state = f"{shared_root(spark)}/tests/{uuid.uuid4().hex}", f"{shared_root(spark)}/tests/{uuid.uuid4().hex}"
    for i, rows in enumerate(parts):
        # Every call goes on where the one before stopped.
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/part{i}")
        assert sorted(map(tuple, silence.station_silence_alarms(spark, landing, registry, state).collect())) == expected[i]
    events = TableSet(spark, f"{state}/silence").read("alarm_events").collect()
    assert sorted((r.batch, r.st_id, r.silent_from, r.op) for r in events) == [
        (1, 1, at(24), "insert"), (1, 2, at(0), "insert"), (2, 1, at(24), "delete"), (2, 2, at(0), "delete"),
        (2, 2, at(10), "insert"), (3, 2, at(10), "update")]


def test_upsert_settles_versions_and_keeps_station_days_together(spark, tmp_path):
    """Updates with several versions per key need no de-duplication, and no station-day is spread over tasks."""
    from pyspark.sql import functions as F

    from aridlake.streaming.upsert import upsert
    path, key = str(tmp_path / "table"), ["station", "hour"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for version in (1, 2):
            updates = spark.range(2 * 40 * 24).select(
                (F.col("id") % 40).alias("station"), F.expr("id div 40 % 24").alias("hour"),
                (F.expr("id div 960") + version).alias("version"), (F.col("id") % 2).cast("string").alias("part"))
            merged = upsert(updates, path, key, ["version"], ["part"], together=["station", "part"])
        tasks = merged.withColumn("task", F.spark_partition_id()).groupBy("station").agg(
            F.count_distinct("task").alias("n"), F.count("*").alias("rows"))
        assert {(r.n, r.rows) for r in tasks.collect()} == {(1, 24)}
        assert merged.select(F.spark_partition_id()).distinct().count() > 1
        assert [tuple(r) for r in spark.read.parquet(path).groupBy("version").count().collect()] == [(3, 960)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
