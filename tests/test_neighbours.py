"""Sensor drift and regional heat events against brute force on made-up stations."""

from __future__ import annotations

import datetime as dt
import math
import random

from aridlake.operators.graphs import saved
from aridlake.operators.neighbours import nearest_stations, regional_heat_events, sensor_drift

PLACES = "station_id long, latitude double, longitude double, zone_geo string"


def km(a, b):
    (y1, x1), (y2, x2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def scattered(n, seed):
    """Half of the stations in one town, some at the very same spot, the others anywhere."""
    dice = random.Random(seed)
    spots = {i: (31 + dice.random() / 50, -8 + dice.random() / 50) if i % 2 else (dice.uniform(22, 36), dice.uniform(-17, -1))
             for i in range(n)}
    return spots | {n + i: spots[1] for i in range(8)}


def test_nearest_stations_match_brute_force(spark):
    spots = scattered(120, 1)
    rows = [(i, *p, "z") for i, p in spots.items()] + [(900, None, None, "z")]
    found = {}
    for r in nearest_stations(spark.createDataFrame(rows, PLACES)).collect():
        found.setdefault(r.station_id, set()).add(r.neighbour_id)
    assert found == {i: set(sorted((j for j in spots if j != i), key=lambda j: (km(spots[i], spots[j]), j))[:5]) for i in spots}
    few = spark.createDataFrame(rows[:3], PLACES)
    assert nearest_stations(few).count() == 6 and nearest_stations(few.limit(0)).count() == 0


def test_drift_is_dated_and_constant_errors_are_ignored(spark):
    dice, start = random.Random(2), dt.datetime(2024, 1, 1)
    rows = []
    for day in range(100):
        weather = dice.uniform(10, 40)
        for s in range(6):
            wrong = 5.0 * (s == 1) + 3.0 * (s == 2 and day >= 60)
            rows += [(s, start + dt.timedelta(days=day, hours=h), weather + wrong + dice.random() / 100) for h in (3, 15)]
    hours = spark.createDataFrame(rows, "station_id long, hour timestamp, temp double")
    pairs = spark.createDataFrame([(a, b) for a in range(6) for b in range(6) if a != b], "station_id long, neighbour_id long")
    found = {r.station_id: r for r in sensor_drift(hours, pairs).collect()}
    assert found[2].shift_date == dt.date(2024, 3, 1) and abs(found[2]["shift"] - 3) < 0.05 and found[2].n_days == 100
    assert all(abs(found[s]["shift"]) < 0.05 for s in (0, 1, 3, 4, 5))
    assert sensor_drift(hours, pairs, min_days=51).count() == 0


def test_heat_events_match_brute_force(spark):
    spots = scattered(150, 3)
    dice, first = random.Random(4), dt.date(2024, 7, 1)
    hot = sorted({(dice.randrange(40), s) for s in spots for _ in range(3)})
    event = {x: x for x in hot}
    changed = True
    while changed:
        changed = False
        for a in hot:
            low = min(event[b] for b in hot if abs(a[0] - b[0]) <= 1 and km(spots[a[1]], spots[b[1]]) <= 100)
            changed, event[a] = changed or low < event[a], min(low, event[a])
    expected = set()
    for root in set(event.values()):
        own = [x for x in hot if event[x] == root]
        expected.add((first + dt.timedelta(root[0]), root[1], first + dt.timedelta(own[-1][0]), len({s for _, s in own}),
                      len({s % 3 for _, s in own}), len(own), max(41.0 + s for _, s in own)))
    alerts = spark.createDataFrame([(s, first + dt.timedelta(d), 41.0 + s) for d, s in hot] + [(900, first, 50.0)],
                                   "st_id long, reading_date date, peak_temp double")
    stations = spark.createDataFrame([(i, *p, f"z{i % 3}") for i, p in spots.items()] + [(900, None, None, "z")], PLACES)
    assert {tuple(r) for r in regional_heat_events(alerts, stations).collect()} == expected
    assert regional_heat_events(alerts.limit(0), stations).count() == 0


def test_saved_steps_are_sized_by_their_rows(spark):
    step = spark.range(50).transform(saved)
    for _ in range(8):
        step = step.join(step.select("id"), "id").transform(saved)
    assert step.count() == 50
    assert int(str(step._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1_000_000
    assert spark.range(0).transform(saved).isEmpty()
