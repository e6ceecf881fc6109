"""Exact numbering and top-k inside groups that may be very large.

A window partitioned by a group sends the whole group to one task. When one
group may hold a large share of the rows (one zone holding a third of the
stations, say), the group is first cut into chunks along the ordering
column, rows are numbered inside each chunk, and every chunk gets the count
of the earlier chunks of its group as offset. Only the (group, chunk) count
table, whose size is groups x chunks, is windowed as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aridlake.operators.joins import lookup_join


def number_within(df: DataFrame, group: str, order_col: str, out_col: str = "n",
                  chunks: int = 64) -> DataFrame:
    """Number rows 1, 2, ... inside each ``group`` in ascending ``order_col`` order.

    ``order_col`` must be unique inside a group. Chunk boundaries are
    approximate quantiles of ``order_col`` per group; because chunks are
    contiguous ranges of the ordering, the numbering is exact whatever the
    quality of the quantiles.
    """
    qs = [i / chunks for i in range(1, chunks)]
    bounds = df.groupBy(group).agg(F.percentile_approx(order_col, qs, 10000).alias("_nw_b"))
    keyed = lookup_join(df, bounds, group, "left")
    keyed = keyed.withColumn(
        "_nw_chunk", F.size(F.filter(F.col("_nw_b"), lambda b: b < F.col(order_col)))).drop("_nw_b")
    counts = keyed.groupBy(group, "_nw_chunk").agg(F.count(F.lit(1)).alias("_nw_cnt"))
    w = Window.partitionBy(group).orderBy("_nw_chunk").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(group, "_nw_chunk", (F.sum("_nw_cnt").over(w) - F.col("_nw_cnt")).alias("_nw_off"))
    rank = F.row_number().over(Window.partitionBy(group, "_nw_chunk").orderBy(order_col))
    ranked = keyed.withColumn("_nw_rank", rank)
    out = lookup_join(ranked, offsets, [group, "_nw_chunk"], "left")
    return out.withColumn(out_col, (F.col("_nw_off") + F.col("_nw_rank")).cast("int")).drop(
        "_nw_chunk", "_nw_off", "_nw_rank")


def top_k_within(df: DataFrame, group: str, order: list, k: int, bucket_key: str,
                 out_col: str = "rank", buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each ``group`` by ``order``, numbered 1..k.

    Two stages: the top ``k`` inside (group, hash bucket), then the top ``k``
    of those per group, so no task ever holds more than ``k x buckets`` rows
    of one group. Rows are spread over buckets by a hash of ``bucket_key``,
    a column that is unique inside a group.
    """
    key = F.col(bucket_key)
    df = df.withColumn("_bk", F.pmod(F.xxhash64(key), F.lit(buckets)))
    first = df.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_bk").orderBy(*order)))
    pre = first.where(F.col("_r") <= k).drop("_r", "_bk")
    ranked = pre.withColumn(out_col, F.row_number().over(Window.partitionBy(group).orderBy(*order))
                            .cast("int"))
    return ranked.where(F.col(out_col) <= k)
