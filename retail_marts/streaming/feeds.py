"""The order feed as a stream, and helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.raw import raw_path
from ..sources.schemas import RAW_ORDERS


def order_feed(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """raw_orders read as a file stream with its declared schema.

    The path is given as a glob so the landed table may be one Parquet file or
    a folder that new files keep arriving in.
    """
    reader = spark.readStream.schema(RAW_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(source_dir, "{" + os.path.basename(raw_path(source_dir, "raw_orders")) + "}"))


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (progress kept in `checkpoint`)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_version_dir(spark: SparkSession, root: str, before: str = "v=~") -> str | None:
    """The newest complete `v=<n>` folder under `root` (one holding a _SUCCESS marker) that sorts below `before`."""
    jvm = spark.sparkContext._jvm
    jroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = jroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jroot):
        return None
    done = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name < before and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(name)
    return os.path.join(root, max(done)) if done else None
