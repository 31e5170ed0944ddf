"""Streaming jobs: results equal the batch answer, across micro-batches and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retail_marts.sources.raw import read_raw
from retail_marts.streaming import jobs as streams

from .oracle import compare, duck


def _land_in_chunks(spark, source_dir, target_dir, chunks):
    """Copy raw_orders into `target_dir/raw_orders.parquet/` as created_at-ordered files."""
    raw = read_raw(spark, source_dir, "raw_orders")
    stamps = sorted(r[0] for r in raw.select("created_at").distinct().collect())
    cuts = [stamps[int(len(stamps) * i / chunks)] for i in range(1, chunks)]
    bounds = [None, *cuts, None]
    out = os.path.join(target_dir, "raw_orders.parquet")
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("created_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("created_at") < F.lit(hi))
        parts.append(raw.where(cond).coalesce(1))
    return out, parts


@pytest.mark.parametrize("name,sql", [
    ("streaming_order_dedup", streams.STREAMING_ORDER_DEDUP_SQL),
    ("streaming_daily_sales", streams.STREAMING_DAILY_SALES_SQL),
    ("realtime_metrics_stream", streams.REALTIME_METRICS_SQL),
])
def test_stream_equals_batch_across_restarts(spark, odd_dir, scratch_dir, name, sql):
    source = os.path.join(scratch_dir, "source")
    out, parts = _land_in_chunks(spark, odd_dir, source, 4)
    state = os.path.join(scratch_dir, "state")
    job = getattr(streams, name)
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(out)
        if i in (1, 3):  # run, stop, land more files, resume from the checkpoint
            result = job(spark, source, state)
    compare(result, duck(odd_dir), sql)
    # a rerun with nothing new changes nothing
    compare(job(spark, source, state), duck(odd_dir), sql)


def test_metric_log_batch_function_matches_sql(spark, sf001):
    compare(streams.realtime_metrics_batch(read_raw(spark, sf001, "raw_orders")), duck(sf001),
            streams.REALTIME_METRICS_SQL)


def test_row_digest_separates_null_from_value(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    digests = [r[0] for r in df.select(streams.row_digest(["x", "y"])).collect()]
    assert digests[0] == digests[2] and digests[0] != digests[1]
