"""Chunked numbering and two-stage top-k against a single-window brute force."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from aridlake.operators.ranking import number_within, top_k_within


def _skewed(spark):
    # one group holds most rows; ids are sparse and not in insertion order
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), F.col("id") % 7))
        .alias("grp"),
        (F.xxhash64("id") % 1000000007).alias("key"),
        (F.col("id") % 97).alias("score"))
    return df.dropDuplicates(["grp", "key"])


def test_number_within_matches_row_number(spark):
    df = _skewed(spark)
    got = number_within(df, "grp", "key", "n", chunks=8)
    brute = df.withColumn("n", F.row_number().over(Window.partitionBy("grp").orderBy("key")))
    a = got.select("grp", "key", "n")
    b = brute.select("grp", "key", F.col("n").cast("int"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_top_k_within_matches_brute_force(spark):
    df = _skewed(spark)
    order = [F.col("score").desc(), F.col("key").asc()]
    got = top_k_within(df, "grp", order, 10, bucket_key="key", buckets=16)
    brute = (df.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order))
                           .cast("int")).where("rank <= 10"))
    cols = ["grp", "key", "score", "rank"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, brute.select(*cols).collect()))
