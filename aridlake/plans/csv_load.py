"""Loading the warehouse tables from their CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aridlake.operators.joins import lookup_join
from aridlake.operators.quality import kpi_range_rules
from aridlake.plans.warehouse import MONTH, Warehouse, _with_month
from aridlake.schemas import STAR_TABLES
from aridlake.sources.exports import read_csv_rows
from aridlake.sources.feeds import typed_rows

FACT = "fait_releves_climatiques"
# Each dimension's id, and the column that no two of its rows share.
DIMENSIONS = {"dim_temps": ("id_temps", "date_complete"), "dim_region": ("id_region", "zone_geo"),
              "dim_station": ("id_station", "code_station")}
# The fact's columns that name a row of a dimension.
REFERENCES = {"id_temps": "dim_temps", "id_region": "dim_region", "station_id": "dim_station"}


def _broken(rules: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules; a test that is NULL passes."""
    return F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in rules]))


def _dimension_rules(df: DataFrame, name: str) -> DataFrame:
    """Mark rows that repeat another's key; of those, the lowest id stays."""
    own_id, key = DIMENSIONS[name]
    order = Window.partitionBy(key).orderBy(F.col(own_id).asc_nulls_last())
    return df.withColumn("_n", F.row_number().over(order)).withColumn(
        "_rules", _broken([(f"repeated_{key}", F.col(key).isNotNull() & (F.col("_n") > 1))])).drop("_n")


def _fact_rules(df: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Mark rows outside a KPI's range or without a loaded row of a dimension."""
    rules = [(name, failed) for name, failed, _ in kpi_range_rules()]
    for column, table in REFERENCES.items():
        ids = dimensions[table].select(F.col(DIMENSIONS[table][0]).alias(f"_{column}")).distinct()
        df = lookup_join(df, ids, F.col(column) == F.col(f"_{column}"), "left")
        rules.append((f"unknown_{column}", F.col(f"_{column}").isNull()))
    return df.withColumn("_rules", _broken(rules)).drop(*[f"_{column}" for column in REFERENCES])


def star_csv_load(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the tables in ``folder`` (a CSV folder per table) into the warehouse at ``root``.

    Columns are matched by header name. Dimensions come before the fact. A row is
    rejected if a value does not fit its column, if it repeats the date, station code
    or zone of its dimension (the lowest id stays), or, in the fact, if a dimension
    lacks its row or a KPI is out of range. Rejected rows go to ``audit_log`` once for
    every rule that they break. One commit publishes all tables.

    Returns how many rows of each table were read, loaded and rejected.
    """
    wh, run_id = Warehouse(spark, root), uuid.uuid4().hex
    change, loaded, counts = wh.change(), {}, []
    for name, schema in STAR_TABLES.items():
        rows = typed_rows(read_csv_rows(spark, f"{folder}/{name}"), schema)
        marked = _fact_rules(rows, loaded) if name == FACT else _dimension_rules(rows, name)
        misfits = F.transform("_misfits", lambda m: F.concat(F.lit("invalid_"), m["column_name"]))
        marked = marked.withColumn("_rules", F.concat(misfits, "_rules")).drop("_misfits")
        # Judged once: the table, the audit rows and the counts are read from the stored result.
        judged = f"{wh.root}/judged/{run_id}/{name}"
        marked.write.parquet(judged)
        marked = spark.read.schema(marked.schema).parquet(judged)
        key = F.col(schema.fields[0].name).cast("string")
        wh.append_log("audit_log", marked.select(
            F.lit(run_id).alias("run_id"), F.lit(name).alias("table_name"), key.alias("row_key"),
            F.explode("_rules").alias("rule"), F.lit(None).cast("string").alias("value")))
        good = marked.where(F.size("_rules") == 0).drop("_rules")
        loaded[name] = change.replace(name, _with_month(good, "obs_date"), MONTH) if name == FACT else change.replace(
            name, good)
        read, rejected = marked.agg(F.count(F.lit(1)), F.count_if(F.size("_rules") > 0)).first()
        counts.append((name, read, read - rejected, rejected))
    change.commit()
    return spark.createDataFrame(counts, "table_name string, n_read bigint, n_loaded bigint, n_rejected bigint")
