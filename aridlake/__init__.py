"""aridlake: a Spark-native warehouse for weather-station and drought-risk analytics.

The package turns raw station feeds (hourly sensor readings, daily agronomic
observations, rain notifications and a versioned station master) into a star
schema with five daily indicators per station: the 30-day water deficit
(IDHC), extreme heat, dry spells, alert frequency and a composite risk score.
Dashboards, urgent-alert lists and zone reports are built on top.

Layout:

* ``functions``  column expressions (text folding, exact decimal rounding,
  KPI formulas and labels, calendar parts)
* ``sources``    explicit-schema readers and writers for feeds and tables
* ``operators``  DataFrame -> DataFrame building blocks (ingest, dimensions,
  windows, facts, quality checks, reports)
* ``plans``      multi-step jobs that write tables (warehouse load, refresh,
  incremental append, exports) and the ``(spark, data_dir)`` job functions
* ``streaming``  Structured Streaming versions of the feed jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
