"""Connected parts of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aridlake.session import run_folder


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table below the shared checkpoint folder.

    Spark sizes a stored table by its files. ``checkpoint()`` would keep the estimate
    of the plan instead, the product of all joined tables; where each step joins the
    one before, that number grows until planning takes all memory.
    """
    path = run_folder(df.sparkSession, "saved")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each ``node`` with its ``root``, the smallest node that links lead to.

    ``links`` has ``node`` and ``other``, in one direction or both. Every step looks at
    the neighbours' roots and then at the root's own, so the steps grow with the
    logarithm of a chain's length. Each is stored in the checkpoint folder.
    """
    both = links.select("node", "other").unionByName(
        links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct().transform(saved)
    roots = nodes.select("node", F.col("node").alias("root")).transform(saved)
    while not both.isEmpty():
        near = both.join(roots.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(
            F.min("root").alias("_near"))
        lower = roots.join(near, "node", "left").select("node", "root", F.least("root", "_near").alias("_next"))
        further = roots.select(F.col("node").alias("_next"), F.col("root").alias("_further"))
        step = lower.join(further, "_next").select("node", "root", F.least("_next", "_further").alias("_next")).transform(saved)
        roots = step.select("node", F.col("_next").alias("root"))
        if step.where("_next < root").isEmpty():
            break
    return roots
