"""Results do not depend on how the input or the shuffles are partitioned."""

from __future__ import annotations

from aridlake.operators import facts as FA
from aridlake.operators import ingest as I
from aridlake.plans.star import Star


def _facts(spark, folder, shuffle, scatter):
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle))
    star = Star(spark, folder)
    obs = star.feeds.observations.repartition(scatter)
    notes = star.feeds.notifications.repartition(scatter)
    days = I.observations_ingest(obs, star.feeds.registry).clean
    notifs = I.notifications_ingest(notes, star.feeds.registry).clean
    facts = FA.station_day_facts(days, star.current, star.feeds.zones, notifs, star.span[0])
    return sorted(map(tuple, facts.collect()))


def test_facts_independent_of_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        a = _facts(spark, odd, 3, 1)
        b = _facts(spark, odd, 17, 11)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
