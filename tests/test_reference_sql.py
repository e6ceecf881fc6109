"""Every job with reference SQL returns exactly what the SQL returns (as a multiset)."""

from __future__ import annotations

import pytest

import oracle
from aridlake.plans import jobs
from aridlake.plans.sql import names, reference_sql

ALL = names()
# Jobs that write whole warehouses or exports; they run on the odd-rows tables here
# and are exercised further in test_publishing.
WRITERS = {"warehouse_load", "warehouse_reload", "star_csv_export", "kpi_report_pack",
           "dashboard_refresh", "dashboard_refresh_concurrent", "fact_incremental_append",
           "fact_merge_resubmissions"}


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck_rows = oracle.duckdb_rows(folder, reference_sql(name))
    assert cols == df.columns
    only_spark, only_duck = oracle.diff(spark_rows, duck_rows, digits=6)
    assert not only_spark and not only_duck, (only_spark, only_duck)


@pytest.mark.parametrize("name", ALL)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("name", [n for n in ALL if n not in WRITERS])
def test_matches_reference_sql_sf001(spark, sf001, name):
    _check(spark, sf001, name)
