"""The warehouse as named SQL views, and a profile of their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aridlake.operators.reports import alert_priorities
from aridlake.plans.warehouse import Warehouse
from aridlake.schemas import (ALERT_COLUMNS, CALENDAR_COLUMNS, DASHBOARD_COLUMNS, FACT_COLUMNS, REGION_COLUMNS,
                              STATION_COLUMNS)

COLUMNS = {"dim_temps": CALENDAR_COLUMNS, "dim_station": STATION_COLUMNS, "dim_region": REGION_COLUMNS,
           "dim_alerte": [c for c in ALERT_COLUMNS if c != "description"], "fait_releves_climatiques": FACT_COLUMNS,
           "mv_dashboard_kpis": DASHBOARD_COLUMNS}
PRIORITIES = "v_alertes_urgentes"


def open_views(wh: Warehouse) -> list[str]:
    """Make every table, and the view of alert priorities, known to SQL by its name.

    All names show one commit, also when the warehouse is updated meanwhile; call this
    again to see the latest.
    """
    state = wh.state()
    tables = {name: wh.read(name, state).select(*columns) for name, columns in COLUMNS.items()}
    tables[PRIORITIES] = alert_priorities(tables["fait_releves_climatiques"], tables["dim_station"], tables["dim_alerte"],
                                          ordered=False)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def profile(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of the named tables: type, NULLs, distinct values, smallest and largest as text.

    Each table is read once, for all of its columns.
    """
    def columns_of(name: str) -> DataFrame:
        df = spark.table(name)
        totals = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.struct(
            F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.lit(kind).alias("data_type"),
            F.count_if(F.col(c).isNull()).alias("n_null"), F.count_distinct(F.col(c)).alias("n_distinct"),
            F.min(c).cast("string").alias("min_value"), F.max(c).cast("string").alias("max_value")).alias(f"_{i}")
            for i, (c, kind) in enumerate(df.dtypes, 1)])
        each = totals.select("n_rows", F.explode(F.array(*[f"_{i}" for i in range(1, len(df.columns) + 1)])).alias("c"))
        return each.select(F.lit(name).alias("table_name"), "c.column_name", "c.position", "c.data_type", "n_rows",
                           "c.n_null", "c.n_distinct", "c.min_value", "c.max_value")

    return reduce(DataFrame.unionByName, map(columns_of, names))
