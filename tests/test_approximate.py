"""Approximate and sampling operators against brute-force answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from aridlake.operators import readings as RD
from aridlake.plans.star import Star


def test_sample_is_exact_size_distinct_and_repeatable(spark, sf001):
    clean = Star(spark, sf001).readings.clean
    a = RD.sample(clean, 1000, seed=7)
    rows = a.collect()
    assert len(rows) == 1000
    assert len({(r.st_id, r.reading_ts) for r in rows}) == 1000
    b = RD.sample(clean.repartition(13), 1000, seed=7)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    assert a.exceptAll(clean.select(*a.columns)).count() == 0
    small = clean.limit(50)
    assert RD.sample(small, 1000).count() == 50


def test_stations_reporting_within_bound(spark, sf001):
    clean = Star(spark, sf001).readings.clean
    est = {r.reading_date: r.n_stations_approx for r in RD.stations_reporting(clean).collect()}
    exact = {r[0]: r[1] for r in clean.groupBy(F.to_date("reading_ts")).agg(
        F.countDistinct("st_id")).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert est[day] == n
        else:
            assert abs(est[day] - n) <= 0.05 * n


def test_zone_quantiles_rank_bounds(spark, sf001):
    star = Star(spark, sf001)
    out = RD.zone_quantiles(star.readings.clean, star.current).collect()
    zones = star.current.select(F.col("station_id").alias("st_id"), "zone_geo")
    values = (star.readings.clean.where(F.col("temp_c").isNotNull()).join(zones, "st_id", "left")
              .groupBy("zone_geo", F.year("reading_ts").alias("y"), F.month("reading_ts").alias("m"))
              .agg(F.sort_array(F.collect_list("temp_c")).alias("v")).collect())
    truth = {(r.zone_geo, r.y, r.m): r.v for r in values}
    for r in out:
        v = truth[(r.zone_geo, r.annee, r.mois)]
        n = len(v)
        assert r.n_values == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo, hi = bisect.bisect_left(v, got), bisect.bisect_right(v, got)
            assert got in v
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
