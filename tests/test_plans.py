"""Physical plans: filters and projections reach the scans, no Python in the hot path."""

from __future__ import annotations

from aridlake.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_workers(spark, sf0001):
    for name in ["dashboard_kpis", "alert_priorities", "idhc_by_zone", "readings_ingest",
                 "station_day_facts", "readings_daily_rollup", "zone_temperature_quantiles"]:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scans_are_pruned_to_needed_columns(spark, sf0001):
    plan = _plan(jobs.readings_completeness(spark, sf0001))
    scan = [line for line in plan.splitlines() if "hourly_readings" in line]
    assert scan and all("source_file" not in line or "ReadSchema" not in line for line in scan)
    plan = _plan(jobs.readings_late_arrivals(spark, sf0001))
    assert "PushedFilters: [IsNotNull(reading_ts)]" in plan


def test_no_global_window_over_facts(spark, sf0001):
    """The only unpartitioned window runs over per-date counts, never over fact rows."""
    plan = _plan(jobs.station_day_facts(spark, sf0001))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        if "], [], [" in line:
            assert "_cnt" in line, line


def test_numbering_reads_the_stored_fact(spark, sf0001):
    """The feeds are read once, before ids are given."""
    assert "daily_observations" not in _plan(jobs.station_day_facts(spark, sf0001))
