"""Lazy assembly of the star schema from the raw feeds of one folder.

``Star`` builds each table on first use and memoises the DataFrame (not its
data), so a job touches only the feeds and steps it needs and Catalyst sees
one plan from the Parquet scans to the result. Only the numbered fact is stored
on the way.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aridlake.operators import dimensions as D
from aridlake.operators import facts as FA
from aridlake.operators import ingest as I
from aridlake.operators import reports as R
from aridlake.schemas import FACT_COLUMNS
from aridlake.session import run_folder
from aridlake.sources.feeds import Feeds


class Star:
    """The warehouse tables derived from the feeds under ``base``, or from what had arrived ``until`` then."""

    def __init__(self, spark: SparkSession, base: str, heat_threshold: float = 35, until: dict | None = None):
        self.spark = spark
        self.feeds = Feeds(spark, base, until)
        self.heat_threshold = heat_threshold

    # ---------------------------------------------------------------- scalars
    @cached_property
    def span(self) -> tuple[dt.date, dt.date]:
        """Smallest and largest observed date: the calendar span."""
        return self.feeds.obs_span()

    @property
    def as_of(self) -> dt.date:
        """Default reference date of the rolling reports: the last observed date."""
        return self.span[1]

    # ---------------------------------------------------------------- ingest
    @cached_property
    def current(self) -> DataFrame:
        return I.station_registry_upsert(self.feeds.registry, self.feeds.zones)

    @cached_property
    def observations(self) -> I.Ingested:
        return I.observations_ingest(self.feeds.observations, self.feeds.registry)

    @property
    def days(self) -> DataFrame:
        return self.observations.clean

    @cached_property
    def observations_kept(self) -> I.Ingested:
        return I.observations_kept(self.feeds.observations, self.feeds.registry)

    @cached_property
    def notifications(self) -> I.Ingested:
        return I.notifications_ingest(self.feeds.notifications, self.feeds.registry)

    @cached_property
    def readings(self) -> I.Ingested:
        return I.readings_ingest(self.feeds.readings, self.feeds.registry)

    @cached_property
    def reading_values(self) -> DataFrame:
        """Clean readings without the landing file name (measure-only jobs)."""
        return I.readings_ingest(self.feeds.readings, self.feeds.registry,
                                 with_source=False).clean

    @cached_property
    def reading_keys(self) -> DataFrame:
        return I.reading_keys(self.feeds.readings, self.feeds.registry)

    # ---------------------------------------------------------------- dimensions
    @cached_property
    def calendar(self) -> DataFrame:
        start, end = self.span
        return D.calendar_dimension(self.spark, start, end)

    @cached_property
    def stations(self) -> I.Ingested:
        return D.station_dimension(self.current)

    @property
    def station_dim(self) -> DataFrame:
        return self.stations.clean

    @cached_property
    def regions(self) -> I.Ingested:
        return D.region_dimension(self.feeds.zones)

    @property
    def region_dim(self) -> DataFrame:
        return self.regions.clean

    @cached_property
    def alert_dim(self) -> DataFrame:
        return D.alert_dimension(self.spark)

    # ---------------------------------------------------------------- facts and views
    @cached_property
    def facts(self) -> DataFrame:
        """The fact with ``id_releve``. Numbering reads its rows several times, so they
        are stored in the shared folder first."""
        path = run_folder(self.spark, "facts")
        self.report_facts.drop("id_releve").write.parquet(path)
        return FA.number_rows_by_date(self.spark.read.parquet(path)).select(*FACT_COLUMNS)

    @cached_property
    def report_facts(self) -> DataFrame:
        """The fact without ``id_releve``: reports never read the surrogate id, and
        numbering costs a shuffle by date plus an offset join."""
        return FA.station_day_facts(self.days, self.current, self.feeds.zones,
                                    self.notifications.clean, self.span[0],
                                    heat_threshold=self.heat_threshold, number=False)

    @cached_property
    def kpis(self) -> DataFrame:
        """Clean station-days with their KPI columns (no keys, no numbering)."""
        return FA.with_station_day_kpis(self.days, self.heat_threshold)

    @cached_property
    def facts_with_station(self) -> DataFrame:
        return R._with_station(self.report_facts, self.station_dim)

    @cached_property
    def dashboard(self) -> DataFrame:
        return R.dashboard_kpis(self.report_facts, self.station_dim, self.region_dim,
                                self.alert_dim)

    @cached_property
    def priorities(self) -> DataFrame:
        return R.alert_priorities(self.report_facts, self.station_dim, self.alert_dim,
                                  ordered=False)
