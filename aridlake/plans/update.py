"""Bringing the published warehouse up to date with newly arrived feed rows.

A late or corrected station-day changes the deficit of the 30 days from it and the dry
streak that runs over it, so facts are recomputed from the first changed day of each
station on, from as many earlier days as the windows reach back. Only months with
changed rows are written again, and one commit publishes all tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aridlake.operators import dimensions as D
from aridlake.operators import facts as FA
from aridlake.operators import quality as Q
from aridlake.operators.ingest import notifications_ingest, observations_ingest, observations_kept
from aridlake.plans.star import Star
from aridlake.plans.warehouse import (LOAD_STAMPS, MONTH, TABLES, Checks, Warehouse, _audit_rows, _with_month,
                                      arrival_marks, dashboard_of)
from aridlake.schemas import FACT_COLUMNS
from aridlake.session import run_folder
from aridlake.sources.feeds import Feeds
from aridlake.sources.table_set import Change

FACT, DAY = "fait_releves_climatiques", ["station_id", "obs_date"]
BEGINNING = dt.date(1000, 1, 1)
DEFICIT_DAYS = 30

KEYS = {"dim_temps": ["date_complete"], "dim_station": ["id_station"], "dim_region": ["id_region"],
        "dim_alerte": ["id_alerte"], FACT: DAY, "mv_dashboard_kpis": ["date_complete", "nom_station"]}
# Columns that may differ between two loads of the same rows.
RUN_COLUMNS = ["id_temps", "id_releve", *LOAD_STAMPS]


def _differs(columns: list[str], left: str, right: str) -> Column:
    return reduce(Column.__or__, [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns], F.lit(False))


def compare(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with their ``op`` (insert, update or delete); keys of equal rows are left out."""
    columns = [c for c in new.columns if c not in keys and c not in RUN_COLUMNS]
    on = reduce(Column.__and__, [F.col(f"old.{k}") == F.col(f"new.{k}") for k in keys])
    both = old.withColumn("_in", F.lit(1)).alias("old").join(new.withColumn("_in", F.lit(1)).alias("new"), on, "full")
    op = (F.when(F.col("old._in").isNull(), "insert").when(F.col("new._in").isNull(), "delete")
          .when(_differs(columns, "old", "new"), "update"))
    return both.select(*[F.coalesce(f"new.{k}", f"old.{k}").alias(k) for k in keys], op.alias("op")).where("op is not null")


def first_changed_days(late: Feeds) -> DataFrame:
    """``(station_id, first_day)`` of every station with newly arrived rows.

    A new version of a station may change all of its days: its zone may be another,
    or it may have been unknown so far.
    """
    days = late.observations.select("station_id", F.col("obs_date").alias("day"))
    alerts = late.notifications.select(F.col("station_code").alias("station_id"), F.col("notif_date").alias("day"))
    versions = late.registry.select("station_id", F.lit(BEGINNING).alias("day"))
    return days.unionByName(alerts).unionByName(versions).where("day is not null").groupBy("station_id").agg(
        F.min("day").alias("first_day"))


def recomputed_facts(star: Star, stored: DataFrame, changed: DataFrame, origin: dt.date) -> DataFrame:
    """Facts of the changed stations from their first changed day on.

    The dry streak stored for the day before tells how far back its run began.
    """
    before = stored.select("station_id", F.date_add("obs_date", 1).alias("first_day"), "jours_sans_pluie")
    reach = F.greatest(F.lit(DEFICIT_DAYS - 1), F.coalesce("jours_sans_pluie", F.lit(0)))
    needed = changed.join(before, ["station_id", "first_day"], "left").select(
        F.col("station_id").alias("_station"), "first_day",
        F.when(F.col("first_day") == F.lit(BEGINNING), F.lit(BEGINNING)).otherwise(
            F.date_sub("first_day", reach)).alias("_from"))
    # The oldest day needed is known before the scan, so that it can skip older files.
    oldest = needed.agg(F.min("_from")).first()[0] or BEGINNING

    def of_changed(df: DataFrame, station: str, day: str) -> DataFrame:
        own = df.where(F.col(day) >= F.lit(oldest))
        return own.join(needed, (F.col(station) == F.col("_station")) & (F.col(day) >= F.col("_from")), "left_semi")

    feeds = star.feeds
    days = observations_ingest(of_changed(feeds.observations, "station_id", "obs_date"), feeds.registry).clean
    notes = notifications_ingest(of_changed(feeds.notifications, "station_code", "notif_date"), feeds.registry).clean
    facts = FA.station_day_facts(days, star.current, feeds.zones, notes, origin, number=False)
    return facts.join(needed, (F.col("station_id") == F.col("_station")) & (F.col("obs_date") >= F.col("first_day")),
                      "left_semi")


def changed_facts(fresh: DataFrame, stored: DataFrame, stamp: dt.datetime) -> DataFrame:
    """Those of the ``fresh`` facts that are new or differ from the stored ones.

    A stored station-day keeps its id and the time of its first load.
    """
    columns = [c for c in FACT_COLUMNS if c not in DAY and c not in RUN_COLUMNS]
    both = fresh.alias("new").join(stored.alias("old"), DAY, "left").where(
        F.col("old.id_releve").isNull() | _differs(columns, "old", "new"))
    rows = both.select(*DAY, *[F.col(f"{'old' if c == 'id_releve' else 'new'}.{c}").alias(c)
                               for c in FACT_COLUMNS if c not in DAY],
                       F.coalesce("old.date_chargement", F.lit(stamp)).alias("date_chargement"),
                       F.lit(stamp).alias("date_maj"))
    last = stored.agg(F.max("id_releve")).first()[0] or 0
    path = run_folder(fresh.sparkSession, "changed_facts")
    rows.write.parquet(path)
    rows = fresh.sparkSession.read.parquet(path)
    added = FA.number_rows_by_date(rows.where("id_releve is null").drop("id_releve"), start_id=last + 1)
    return _with_month(rows.where("id_releve is not null").unionByName(added), "obs_date")


def _in_months(df: DataFrame, months: list[int]) -> DataFrame:
    return df.where((F.col("annee") * 100 + F.col("mois")).isin(months))


def _months(df: DataFrame) -> set[int]:
    """Months with rows, as numbers like 202406."""
    return {r[0] for r in df.select((F.col("annee") * 100 + F.col("mois")).cast("int")).distinct().collect()}


def _replace_if_changed(change: Change, name: str, df: DataFrame) -> DataFrame:
    """Write a whole small table only if a row differs; returns what differs."""
    stored, files = change.read(name), change.after[name]
    change.replace(name, df)
    found = compare(stored, change.read(name), KEYS[name])
    if found.isEmpty():
        change.after[name] = files
    return found


def warehouse_update(spark: SparkSession, data_dir: str, root: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Add the feed rows that arrived since the last load or update to the warehouse at ``root``.

    Afterwards every table holds what a full load would publish, except that stored
    station-days keep their id, and calendar ids keep counting from the first load's
    first day. Returns, per table, its rows before and after and how many keys were
    inserted, updated and deleted. All tables are validated and then published by one
    commit; a refused or stopped run leaves the old state readable. A second run
    finds no new rows and writes nothing.
    """
    wh = Warehouse(spark, root)
    change = wh.change()
    marks = {name: dt.datetime.fromisoformat(mark) for name, mark in change.before["notes"].items()}
    star, late = Star(spark, data_dir), Feeds(spark, data_dir, after=marks)
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = uuid.uuid4().hex
    checks = Checks(wh, run_id)
    before = {name: change.read(name) for name in TABLES}
    found = {}

    late_days = observations_kept(late.observations, star.feeds.registry)
    wh.append_log("audit_log", _audit_rows(run_id, FACT, Q.day_violations(late_days.clean), DAY, "rule", "value").unionByName(
        _audit_rows(run_id, FACT, late_days.quarantine, DAY, "reason")))

    # Dimensions first: they are small next to the fact and are compared as a whole.
    first = before["dim_temps"].orderBy("date_complete").first()
    start, end = star.span
    origin = first.date_complete - dt.timedelta(days=first.id_temps - 1) if first else start
    found["dim_temps"] = _replace_if_changed(change, "dim_temps", D.calendar_dimension(spark, start, end, origin))
    found["dim_station"] = _replace_if_changed(change, "dim_station", star.station_dim)

    stored = before[FACT]
    facts = changed_facts(recomputed_facts(star, stored, first_changed_days(late), origin), stored, stamp)
    touched = _months(facts)
    if touched:
        kept = _in_months(stored, sorted(touched)).join(facts.select(*DAY), DAY, "left_anti")
        written = change.replace_partitions(FACT, kept.unionByName(facts).select(*stored.columns), MONTH)
        checks.fact(_in_months(written, sorted(touched)), change, star.current)

    # A renamed station changes all of its dashboard rows.
    renamed = change.read(FACT).join(found["dim_station"].select(F.col("id_station").alias("station_id")), "station_id",
                                     "left_semi")
    shown = sorted(touched | _months(renamed))
    if shown:
        old = _in_months(before["mv_dashboard_kpis"], shown)
        built = dashboard_of(_in_months(change.read(FACT), shown), change)
        written = change.replace_partitions("mv_dashboard_kpis", built, MONTH)
        new = _in_months(written, shown)
        checks.dashboard(new)
        found["mv_dashboard_kpis"] = compare(old, new, KEYS["mv_dashboard_kpis"])
        found[FACT] = compare(_in_months(stored, shown), _in_months(change.read(FACT), shown), DAY)
    change.commit({name: mark.isoformat() for name, mark in (marks | arrival_marks(star.feeds)).items()})

    rows = []
    for name in TABLES:
        ops = {r.op: r["count"] for r in found[name].groupBy("op").count().collect()} if name in found else {}
        rows.append((name, before[name].count(), change.read(name).count(),
                     *[ops.get(op, 0) for op in ("insert", "update", "delete")]))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_inserted bigint, "
                                       "rows_updated bigint, rows_deleted bigint")
