"""Publishing the star schema: full load, idempotent reload, refreshes and merges.

The warehouse is a ``TableSet``: a run writes new files, validates them, and only
then commits all tables at once, so a failed validation publishes nothing and readers
never see tables of different states. The fact and the dashboard are partitioned by
year and month; the station-day grain keeps a month partition to (stations x 31) rows.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridlake.operators import facts as FA
from aridlake.operators.ingest import current_station_versions, observations_ingest
from aridlake.operators import quality as Q
from aridlake.operators import reports as R
from aridlake.operators.joins import lookup_join
from aridlake.plans.star import Star
from aridlake.schemas import DASHBOARD_COLUMNS, FACT_COLUMNS
from aridlake.session import run_folder
from aridlake.sources.exports import append_load
from aridlake.sources.feeds import ARRIVAL, Feeds
from aridlake.sources.storage import VersionedTable
from aridlake.sources.table_set import Change, TableSet

TABLES = ["dim_temps", "dim_station", "dim_region", "dim_alerte",
          "fait_releves_climatiques", "mv_dashboard_kpis"]


# Load time stamps of stored fact rows: first load and last update.
LOAD_STAMPS = ("date_chargement", "date_maj")


def apply_defaults(df: DataFrame, loaded_at: dt.datetime, source: str | None = None) -> DataFrame:
    """Fill the fact's defaults for columns that are *absent* (an explicit NULL stays NULL).

    Load stamps take ``loaded_at``; the heat flag defaults to false, the
    quality grade to Bonne and the source to ``source`` when given.
    """
    defaults = {"date_chargement": F.lit(loaded_at), "date_maj": F.lit(loaded_at),
                "flag_alerte_temperature": F.lit(False), "qualite_donnee": F.lit("Bonne")}
    if source is not None:
        defaults["source_donnee"] = F.lit(source)
    return df.withColumns({c: v for c, v in defaults.items() if c not in df.columns})


class LoadRefused(Exception):
    """A validation rule failed; nothing was published."""


class Warehouse(TableSet):
    """The published tables under one root folder, and the logs of the runs that wrote them."""

    def append_log(self, name: str, df: DataFrame) -> None:
        """Append rows to a log table (audit and load logs are append-only)."""
        append_load(df, f"{self.root}/{name}")


def _with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumns({"annee": F.year(date_col).cast("smallint"),
                           "mois": F.month(date_col).cast("smallint")})


def check_unique(df: DataFrame, keys: list[str]) -> int:
    """Number of key values occurring more than once (one aggregate)."""
    return df.groupBy(*keys).count().where(F.col("count") > 1).count()


def check_foreign_key(df: DataFrame, col: str, dim: DataFrame, dim_col: str) -> int:
    """Rows whose non-NULL ``col`` has no row in ``dim``."""
    keys = dim.select(F.col(dim_col).alias("_fk")).distinct()
    return lookup_join(df.where(F.col(col).isNotNull()), keys,
                       F.col(col) == F.col("_fk"), "left_anti").count()


def _audit_rows(run_id: str, table: str, df: DataFrame, key: list[str], rule: str,
                value: str | None = None) -> DataFrame:
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
    return df.select(F.lit(run_id).alias("run_id"), F.lit(table).alias("table_name"),
                     key_text.alias("row_key"), F.col(rule).alias("rule") if rule in df.columns
                     else F.lit(rule).alias("rule"),
                     (F.col(value).cast("string") if value else F.lit(None).cast("string"))
                     .alias("value"))


def load_violations(star: Star, run_id: str) -> DataFrame:
    """Audit rows of one load: broken rules, oversized measures and quarantined rows."""
    fact, day = "fait_releves_climatiques", ["station_id", "obs_date"]
    parts = [_audit_rows(run_id, fact, Q.day_violations(star.observations_kept.clean), day, "rule", "value"),
             _audit_rows(run_id, fact, star.observations.quarantine, day, "reason"),
             _audit_rows(run_id, "dim_temps", Q.calendar_violations(star.calendar), ["date_complete"], "rule", "value"),
             _audit_rows(run_id, "dim_alerte", Q.alert_violations(star.alert_dim), ["id_alerte"], "rule", "value"),
             _audit_rows(run_id, "dim_station", star.stations.quarantine, ["station_id"], "reason"),
             _audit_rows(run_id, "dim_region", star.regions.quarantine, ["id_region"], "reason")]
    return reduce(DataFrame.unionByName, parts)


def arrival_marks(feeds: Feeds) -> dict[str, dt.datetime]:
    """The latest arrival in every feed that the warehouse is loaded from."""
    tables = {"station_registry": feeds.registry, "rain_notifications": feeds.notifications,
              "daily_observations": feeds.observations}
    marks = {name: df.agg(F.max(ARRIVAL[name])).first()[0] for name, df in tables.items()}
    return {name: mark for name, mark in marks.items() if mark is not None}


class Checks:
    """The rules that published tables keep. A broken one is logged and refuses the run."""

    def __init__(self, wh: Warehouse, run_id: str):
        self.wh, self.run_id = wh, run_id

    def require(self, holds: bool, table: str, rule: str) -> None:
        if not holds:
            self.wh.append_log("audit_log", self.wh.spark.createDataFrame(
                [(self.run_id, table, None, rule, None)],
                "run_id string, table_name string, row_key string, rule string, value string"))
            raise LoadRefused(f"{table}: {rule}")

    def fact(self, facts: DataFrame, change: Change, stations: DataFrame) -> None:
        """Unique station-days whose calendar, region, station and alert exist.

        ``stations`` are the current ones: those without a zone have facts, but no
        row in the station dimension.
        """
        name = "fait_releves_climatiques"
        self.require(check_unique(facts, ["station_id", "obs_date"]) == 0, name, "repeated (station_id, obs_date)")
        keys = Q.integrity_report(facts, change.read("dim_temps"), stations.withColumnRenamed(
            "station_id", "id_station"), change.read("dim_region")).first()
        alerts = check_foreign_key(facts, "id_alerte", change.read("dim_alerte"), "id_alerte")
        for column, missing in [("id_temps", keys.erreurs_temps), ("station_id", keys.erreurs_station),
                                ("id_region", keys.erreurs_region), ("id_alerte", alerts)]:
            self.require(not missing, name, f"unknown {column}")

    def dashboard(self, dashboard: DataFrame) -> None:
        self.require(check_unique(dashboard, ["date_complete", "nom_station"]) == 0, "mv_dashboard_kpis",
                     "repeated (date_complete, nom_station)")


MONTH = ["annee", "mois"]


def warehouse_load(spark: SparkSession, data_dir: str, root: str, loaded_at: dt.datetime | None = None,
                   until: dt.datetime | None = None) -> DataFrame:
    """Load the feeds under ``data_dir`` into the warehouse at ``root``.

    Dimensions are built before the fact (calendar, region, station). The
    region and alert tables are loaded only when empty; calendar, station,
    fact and dashboard are replaced. The fact must have a unique
    (station_id, obs_date) and valid calendar, region, station and alert keys;
    otherwise ``LoadRefused`` is raised. All tables are written and checked, then
    one commit publishes them, so a refused, failed or stopped load changes none.
    Violations and quarantined rows are appended to ``audit_log``, also when the
    load is refused, with the reason; counts and elapsed time to ``load_log``.
    With ``until``, only rows that had arrived by then are loaded.
    """
    started = time.time()
    run_id = uuid.uuid4().hex
    wh = Warehouse(spark, root)
    star = Star(spark, data_dir, until=until and {name: until for name in (
        "station_registry", "rain_notifications", "daily_observations")})
    marks = star.feeds.until or arrival_marks(star.feeds)
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    wh.append_log("audit_log", load_violations(star, run_id))
    checks, change = Checks(wh, run_id), wh.change()

    change.replace("dim_temps", star.calendar)
    for name, seed in [("dim_region", star.region_dim), ("dim_alerte", star.alert_dim)]:
        stored = change.read(name)
        if stored is None or stored.isEmpty():
            change.replace(name, seed)
    change.replace("dim_station", star.station_dim)
    stored_fact = apply_defaults(_with_month(star.facts, "obs_date"), stamp)
    facts = change.replace("fait_releves_climatiques", stored_fact.select(*FACT_COLUMNS, *LOAD_STAMPS, *MONTH), MONTH)
    checks.fact(facts, change, star.current)
    dashboard = change.replace("mv_dashboard_kpis", dashboard_of(facts, change), MONTH)
    checks.dashboard(dashboard)
    change.commit({name: mark.isoformat() for name, mark in marks.items()})

    n_rows = {name: change.read(name).count() for name in TABLES}
    n_facts = n_rows["fait_releves_climatiques"]
    quarantined = {"dim_station": star.stations.quarantine.count(),
                   "fait_releves_climatiques": star.feeds.observations.count() - n_facts,
                   "mv_dashboard_kpis": n_facts - n_rows["mv_dashboard_kpis"]}
    elapsed = time.time() - started
    rows = [(t, n_rows[t], quarantined.get(t, 0)) for t in TABLES]
    result = spark.createDataFrame(rows, "table_name string, row_count bigint, quarantined bigint")
    wh.append_log("load_log", result.withColumns({
        "run_id": F.lit(run_id), "elapsed_s": F.lit(elapsed), "loaded_at": F.lit(stamp)}))
    return result


def dashboard_of(facts: DataFrame, change: Change) -> DataFrame:
    """Dashboard rows of stored facts, with the dimensions as they will be after the change."""
    return R.dashboard_kpis(facts.select(*FACT_COLUMNS), change.read("dim_station"), change.read("dim_region"),
                            change.read("dim_alerte"))


def audit_log(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Append every inconsistency of the feeds to the audit table at ``root``; returns this run's rows.

    These are station-days that break a rule or do not fit the fact's columns,
    current station rows that break one, and station ids that no station has.
    """
    run_id = uuid.uuid4().hex
    star = Star(spark, data_dir)
    feeds, kept = star.feeds, star.observations_kept.clean
    days = Q.day_violations(kept).withColumn("table_name", F.lit("daily_observations"))
    stations = Q.station_violations(current_station_versions(feeds.registry)).withColumn(
        "table_name", F.lit("station_registry"))
    unknown = Q.orphan_facts(feeds.observations, feeds.readings, feeds.notifications, feeds.registry).select(
        "table_name", "station_id", F.lit("unknown_station").alias("rule"))
    found = days.unionByName(stations, allowMissingColumns=True).unionByName(unknown, allowMissingColumns=True)
    log = Warehouse(spark, root)
    log.append_log("feed_audit", found.select(F.lit(run_id).alias("run_id"), "table_name", "station_id",
                                              "obs_date", "rule", "value"))
    return spark.read.parquet(f"{log.root}/feed_audit").where(F.col("run_id") == run_id)


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-independent content hash of a table (load stamps excluded)."""
    cols = [c for c in df.columns if c not in LOAD_STAMPS]
    h = F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h"))


def warehouse_reload(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Run the load twice on the same input and compare every table's content."""
    wh = Warehouse(spark, root)
    warehouse_load(spark, data_dir, root)
    first = {t: table_fingerprint(wh.read(t)).first() for t in TABLES}
    warehouse_load(spark, data_dir, root)
    second = {t: table_fingerprint(wh.read(t)).first() for t in TABLES}
    rows = [(t, int(first[t]["n"]), int(second[t]["n"]),
             first[t]["n"] == second[t]["n"] and first[t]["h"] == second[t]["h"]) for t in TABLES]
    return spark.createDataFrame(
        rows, "table_name string, row_count bigint, row_count_second bigint, same boolean")


# ------------------------------------------------------------------------ dashboard refresh

REFRESH_COLUMNS = ["date_complete", "nom_station", "zone_geo", "temperature_max", "idhc_30j",
                   "score_risque", "categorie_risque"]


def _refuse_repeated_keys(df: DataFrame) -> None:
    if check_unique(df, ["date_complete", "nom_station"]) > 0:
        raise LoadRefused("dashboard repeats (date_complete, nom_station)")


def dashboard_refresh(spark: SparkSession, dashboard: DataFrame, path: str) -> DataFrame:
    """Replace the stored snapshot at ``path``, partitioned by year and month.

    The new rows are written beside the old ones and become the snapshot only
    when they are complete and their key is unique. A refused or failed refresh
    leaves the stored snapshot readable; a refused one returns it.
    """
    current = dashboard_refresh_concurrent(spark, dashboard, VersionedTable(spark, path))
    return current.select(*DASHBOARD_COLUMNS)


def dashboard_refresh_concurrent(spark: SparkSession, dashboard: DataFrame,
                                 table: VersionedTable) -> DataFrame:
    """Stage a new snapshot version beside the old one, validate it, switch readers.

    Readers keep reading the old version until the commit marker of the new
    one exists; a failed validation never writes that marker.
    """
    try:
        table.publish(dashboard, partition_by=["annee", "mois"], validate=_refuse_repeated_keys)
    except LoadRefused:
        pass
    current = table.read()
    return current if current is not None else spark.createDataFrame([], dashboard.schema)


# ------------------------------------------------------------------------ incremental loads

def _facts_for(star: Star, observations: DataFrame, number: bool) -> DataFrame:
    """Facts of the given raw observations, with the warehouse's calendar start."""
    days = observations_ingest(observations, star.feeds.registry).clean
    return FA.station_day_facts(days, star.current, star.feeds.zones,
                                star.notifications.clean, star.span[0], number=number)


def store_facts_as_of(spark: SparkSession, star: Star, cutoff: dt.datetime,
                      table: VersionedTable) -> DataFrame:
    """Publish the fact built from submissions up to ``cutoff`` (the stored state)."""
    obs = star.feeds.observations.where(F.col("submitted_at") <= F.lit(cutoff))
    facts = _facts_for(star, obs, number=True)
    return table.publish(_with_month(facts, "obs_date"), partition_by=["annee", "mois"])


def fact_incremental_append(spark: SparkSession, star: Star, path: str) -> DataFrame:
    """Append station-days that are not stored yet, continuing ``id_releve``.

    New files are appended to the stored partitions (existing files are never
    rewritten). A station-day already stored is never re-emitted, so a
    repeated or resumed run adds nothing twice.
    """
    stored = spark.read.parquet(path)
    keys = stored.select(F.col("station_id").alias("_sid"), F.col("obs_date").alias("_d"))
    max_id = stored.agg(F.max("id_releve")).first()[0] or 0
    full = _facts_for(star, star.feeds.observations, number=False)
    new = full.join(keys, (full["station_id"] == keys["_sid"]) & (full["obs_date"] == keys["_d"]),
                    "left_anti")
    new = FA.number_rows_by_date(new.drop("id_releve"), start_id=max_id + 1)
    new = _with_month(new.select(*FACT_COLUMNS), "obs_date")
    append_load(new, path, partition_by=["annee", "mois"])
    # The appended rows are exactly those numbered after the previous maximum.
    added = spark.read.parquet(path).where(F.col("id_releve") > max_id)
    return added.select("id_releve", "station_id", "obs_date", "idhc_30j", "jours_sans_pluie",
                        "score_risque")


MERGE_COMPARED = [c for c in FACT_COLUMNS if c not in ("id_releve", "id_temps", "station_id",
                                                       "obs_date")]


# Columns whose change makes a station-day an update in the eyes of a reader.
MEASURES_AND_KPIS = [c for c in MERGE_COMPARED if c not in ("id_alerte", "id_region", "qualite_donnee", "source_donnee")]


def fact_merge_resubmissions(spark: SparkSession, star: Star, table: VersionedTable) -> DataFrame:
    """Merge the fact rebuilt from all submissions into the stored fact by station-day.

    Changed rows keep their ``id_releve``; new station-days get ids after the
    largest stored one. The merged table is published as a new version, so
    readers switch from the old table to the merged one at once. Returns the
    inserted rows and those whose measures or KPIs changed; a row of which only the
    grade, source or alert changed is stored too.
    """
    stored = table.read()
    max_id = stored.agg(F.max("id_releve")).first()[0] or 0
    full = _facts_for(star, star.feeds.observations, number=False).drop("id_releve")
    old = stored.select("station_id", "obs_date", "id_releve",
                        *[F.col(c).alias(f"_old_{c}") for c in MERGE_COMPARED])
    joined = full.join(old, ["station_id", "obs_date"], "left")
    changed = F.lit(False)
    for c in MEASURES_AND_KPIS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    op = F.when(F.col("id_releve").isNull(), F.lit("insert")).when(changed, F.lit("update"))
    joined = joined.withColumn("op", op)
    inserts = FA.number_rows_by_date(
        joined.where(F.col("op") == "insert").drop("id_releve"), start_id=max_id + 1)
    merged = (joined.where(F.col("op").isNull() | (F.col("op") != "insert"))
              .unionByName(inserts, allowMissingColumns=False))
    # Stored with its marks first: the table and the result are both read from there.
    path = run_folder(spark, "merged")
    merged.write.parquet(path)
    merged = spark.read.parquet(path)
    table.publish(_with_month(merged.select(*FACT_COLUMNS), "obs_date"),
                  partition_by=["annee", "mois"])
    out = merged.where(F.col("op").isNotNull()).select(
        "station_id", "obs_date", "op", "temperature_max", "precipitations_jour", "idhc_30j",
        "jours_sans_pluie", "score_risque")
    return out


# ------------------------------------------------------------------------ report pack

REPORTS = ["idhc_by_zone", "extreme_heat", "drought_by_zone", "dashboard_recent", "urgent_alerts"]


def kpi_report_pack(spark: SparkSession, star: Star, root: str,
                    as_of: dt.date | None = None) -> DataFrame:
    """Run the five standing reports on one fact snapshot and publish each as a table.

    The fact and its dimensions are published by one commit. Every report reads that
    state, so all five see the same warehouse even if the feeds change meanwhile.
    """
    as_of = as_of or star.as_of
    wh = Warehouse(spark, root)
    change = wh.change()
    for name, df in [("dim_station", star.station_dim), ("dim_region", star.region_dim), ("dim_alerte", star.alert_dim)]:
        change.replace(name, df)
    change.replace("fait_releves_climatiques", _with_month(star.facts, "obs_date"), MONTH)
    change.commit()
    state = wh.state()
    facts = wh.read("fait_releves_climatiques", state).select(*FACT_COLUMNS)
    stations, regions, alerts = (wh.read(name, state) for name in ("dim_station", "dim_region", "dim_alerte"))
    with_station = R._with_station(facts, stations)
    dashboard = R.dashboard_kpis(facts, stations, regions, alerts)
    priorities = R.alert_priorities(facts, stations, alerts, ordered=False)
    built = {
        "idhc_by_zone": R.idhc_by_zone(with_station, as_of),
        "extreme_heat": R.extreme_heat(with_station),
        "drought_by_zone": R.drought_by_zone(with_station),
        "dashboard_recent": R.dashboard_recent(dashboard, as_of),
        "urgent_alerts": R.urgent_alerts(priorities),
    }
    rows = []
    for name in REPORTS:
        written = VersionedTable(spark, f"{root}/report_{name}").publish(built[name])
        rows.append((name, int(written.count()), as_of))
    return spark.createDataFrame(rows, "report string, row_count bigint, as_of date")
