"""Spark session settings and the shared storage root.

Jobs that persist tables or streaming progress write below the folder the
cluster names in `spark.checkpoint.dir`; it must be storage every executor
sees (HDFS, S3, a shared mount), never a machine-local temporary folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Settings the marts rely on: AQE for runtime coalescing and skew splits,
# a UTC session so timestamp arithmetic never shifts by a zone offset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "retail-marts",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the marts rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Falls back to the SparkContext checkpoint directory; raises when neither
    is set, because a silently chosen local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root


def stored(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it in the shared folder, for a result that several steps read."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def storage_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "retail_marts", *parts)
