"""Idempotent partition-level upserts into Parquet tables, for ``foreachBatch``.

A micro-batch touches a few partitions of a served table. Only those
partitions are read, merged with the batch, and rewritten with dynamic
partition overwrite; the rest of the table is untouched. Merging keeps, per
key, the row that is largest on the ordering columns (for example the
latest submission), so replaying a batch after a crash yields the same
table. The merged rows are checkpointed to the shared checkpoint folder
before the overwrite so the rewrite never reads files it is replacing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aridlake.operators.joins import lookup_join
from aridlake.session import shared_root
from aridlake.sources import storage


def keep_latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the maximum of (order..., other columns), NULL lowest."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    w = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_w")
    agg = df.groupBy(*keys).agg(w)
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest]).select(*df.columns)


def _existing(df_like: DataFrame, path: str) -> DataFrame | None:
    spark = df_like.sparkSession
    if not storage.exists(spark, path):
        return None
    old = spark.read.parquet(path)
    return old.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in df_like.schema.fields])


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
    shared_root(df.sparkSession)
    stable = df.checkpoint(eager=True)
    (stable.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
    return stable


def upsert(updates: DataFrame, path: str, keys: list[str], order: list[str],
           partition_cols: list[str], together: list[str] | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``path``; returns the touched partitions' rows.

    ``updates`` may hold several rows per key. All rows of a key lie in one partition. With
    ``together``, some of the keys and partition columns, rows that are equal in these are
    merged and returned in one task, so that grouping them afterwards moves few rows.
    """
    touched = updates.select(*partition_cols).distinct()
    old = _existing(updates, path)
    combined = updates
    if old is not None:
        combined = old.join(F.broadcast(touched), partition_cols, "left_semi").unionByName(updates)
    if together:
        combined = combined.repartition(*together)
    merged = keep_latest(combined, keys + partition_cols, order)
    return _overwrite_partitions(merged, path, partition_cols)


def replace_partitions(rows: DataFrame, touched: DataFrame, path: str,
                       partition_cols: list[str], marker_col: str) -> None:
    """Replace the whole content of the ``touched`` partitions with ``rows``.

    A touched partition left without rows (everything in it was retracted)
    gets one marker row whose ``marker_col`` is NULL, so the overwrite still
    empties it; readers drop rows with a NULL ``marker_col``.
    """
    present = rows.select(*partition_cols).distinct()
    empty = lookup_join(touched, present, partition_cols, "left_anti")
    markers = empty.select(*[F.col(c) for c in partition_cols])
    for f in rows.schema.fields:
        if f.name not in partition_cols:
            markers = markers.withColumn(f.name, F.lit(None).cast(f.dataType))
    _overwrite_partitions(rows.unionByName(markers.select(*rows.columns)), path, partition_cols)


def read_served(spark, path: str, marker_col: str, columns: list[str]) -> DataFrame:
    """Rows of a served table, without partition markers."""
    return spark.read.parquet(path).where(F.col(marker_col).isNotNull()).select(*columns)
