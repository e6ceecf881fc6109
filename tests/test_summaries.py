"""Stored zone summaries and the catalogue of the warehouse."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aridlake.plans import jobs
from aridlake.plans import summaries as S
from aridlake.plans.star import Star
from aridlake.session import shared_root
from aridlake.sources.feeds import Feeds
from aridlake.sources.table_set import TableSet


def _folder(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_periods_are_answered_within_the_stated_errors(spark, odd):
    star, days = Star(spark, odd), 30
    zones = {r.station_id: r.zone_geo for r in star.current.collect()}
    readings = defaultdict(list)
    for r in star.reading_values.select("st_id", F.to_date("reading_ts").alias("d"), "temp_c").collect():
        readings[zones[r.st_id], r.d].append((r.st_id, r.temp_c))
    rows = jobs.rolling_zone_summaries(spark, odd).collect()
    assert {(r.zone_geo, r.period_end) for r in rows} == readings.keys() and len(rows) == len(readings)
    for row in rows[::7]:
        own = [x for i in range(days) for x in readings.get((row.zone_geo, row.period_end - dt.timedelta(days=i)), [])]
        temps = sorted(t for _, t in own if t is not None)
        assert (row.n_readings, row.n_temp, row.temp_max) == (len(own), len(temps), max(temps, default=None))
        assert row.n_stations == len({s for s, _ in own})
        for value, q in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)] if temps else []:
            first, last = temps.index(value) + 1, len(temps) - temps[::-1].index(value)
            assert first - 0.01 * len(temps) - 1 <= q * len(temps) <= last + 0.01 * len(temps) + 1


def test_only_summaries_of_new_readings_are_renewed(spark, odd):
    tables, feeds = TableSet(spark, _folder(spark, "summaries")), Feeds(spark, odd)
    last = feeds.readings.agg(F.max("received_at")).first()[0]
    early = {"hourly_readings": last - dt.timedelta(days=20)}
    everything = S.renew_summaries(tables, Feeds(spark, odd, until=early))
    renewed = S.renew_summaries(tables, feeds)
    assert renewed and len(renewed) < len(everything) / 2
    state = tables.state()
    assert S.renew_summaries(tables, feeds) == set() and tables.state() == state
    whole = TableSet(spark, _folder(spark, "summaries"))
    S.renew_summaries(whole, feeds)
    plain = ["zone_geo", "reading_date", "n_readings", "n_temp", "temp_max"]
    mine, full = (t.read(S.TABLE).select(plain) for t in (tables, whole))
    assert mine.exceptAll(full).count() == full.exceptAll(mine).count() == 0


@pytest.fixture(scope="module")
def catalogue(spark, sf0001):
    return {(r.table_name, r.column_name): r for r in jobs.warehouse_catalog(spark, sf0001).collect()}


def test_every_table_is_open_to_sql_and_profiled(spark, sf0001, catalogue):
    facts = spark.sql("""select f.station_id, s.nom_station, f.temperature_max from fait_releves_climatiques f
                         join dim_station s on s.id_station = f.station_id join dim_temps using (id_temps)""")
    assert facts.count() == catalogue["v_alertes_urgentes", "priorite"].n_rows > 0
    row = catalogue["fait_releves_climatiques", "temperature_max"]
    own = spark.table("fait_releves_climatiques").agg(
        F.count(F.lit(1)), F.count_if(F.col("temperature_max").isNull()), F.count_distinct("temperature_max"),
        F.min("temperature_max"), F.max("temperature_max")).first()
    assert (row.n_rows, row.n_null, row.n_distinct, row.min_value, row.max_value) == (*own[:3], str(own[3]), str(own[4]))
    assert (row.position, row.data_type) == (7, "decimal(5,2)")
    assert catalogue["dim_temps", "est_weekend"].min_value == "false"
    assert len({t for t, _ in catalogue}) == 7


