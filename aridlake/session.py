"""Session helpers: building a session and locating shared working storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "aridlake",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs rely on.

    The session clock is pinned to UTC because every feed time stamp is a
    zone-less UTC value. Adaptive execution stays on so that shuffle
    partitions are coalesced and skewed joins split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    This is the folder named by ``spark.checkpoint.dir``. Jobs never fall back
    to a machine-local temporary folder: on a cluster that would be invisible
    to other executors. The Spark context's checkpoint folder is aligned with
    the setting so ``DataFrame.checkpoint()`` writes there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the cluster (for example an object-store or HDFS path)")
    root = root.rstrip("/")
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root + "/rdd")
    except Exception:
        pass
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"
