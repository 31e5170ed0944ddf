"""Streaming jobs over the order feed.

* `streaming_order_dedup` passes each distinct row on once. The dedup state
  is keyed by a SHA-256 digest of the whole row (nulls included), 32 bytes
  per distinct row instead of the row itself; the file sink and the
  checkpoint together make output exactly-once across restarts.
* `streaming_daily_sales` merges each micro-batch into per-order state (the
  latest rows of every order) and re-derives only the days the batch
  touched, writing each new daily table as a complete version folder, so a
  re-executed batch after a stop rewrites its own version and nothing else.
* `realtime_metrics_stream` keeps rows that arrive within 48 hours of the
  order, and emits an hour window once the feed has moved 48 hours past its
  end: no kept row of that window can arrive any more, so the emitted
  counts are final.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day
from ..functions.money import TOTAL, money_total, net_amount
from ..operators.versions import CURRENT_ORDERS_CTE, completed, latest_version, with_ctes
from ..sources import loads, warehouse
from ..sources.schemas import RAW_ORDERS
from .feeds import latest_version_dir, order_feed, run_until_caught_up

LATENESS_HOURS = 48
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COLUMNS = RAW_ORDERS.fieldNames()
PROGRESS = "mark timestamp_ntz, closed timestamp_ntz"
METRICS = "timestamp timestamp_ntz, metric_name string, metric_value double, dimension string"


def _root(spark: SparkSession, source_dir: str, name: str, root: str | None) -> str:
    return root or os.path.join(loads.default_root(spark, source_dir, "streams"), name)


# --- dedup ------------------------------------------------------------------

def row_digest(columns: list[str]) -> F.Column:
    """SHA-256 of the row as JSON with nulls kept, so rows differing only by a null differ."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {
        "ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256))


def dedup_rows(feed: DataFrame) -> DataFrame:
    return (feed.withColumn("_row_digest", row_digest(feed.columns))
            .dropDuplicates(["_row_digest"]).drop("_row_digest"))


def streaming_order_dedup(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream raw_orders into a sink holding each distinct row once; return the sink.

    The digests are kept in RocksDB, on disk, as their number grows with the feed.
    """
    root = _root(spark, source_dir, "order_dedup", root)
    sink = os.path.join(root, "rows")
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_ON_DISK)
    writer = dedup_rows(order_feed(session, source_dir)).writeStream.format("parquet").option("path", sink)
    run_until_caught_up(writer, os.path.join(root, "_checkpoint"))
    return spark.read.schema(RAW_ORDERS).parquet(sink)


# --- daily sales upsert -----------------------------------------------------

def daily_orders(current: DataFrame) -> DataFrame:
    """Orders, buyers and net revenue per day over completed current orders."""
    per = (completed(current).groupBy(day("order_date").alias("date"), "customer_id")
           .agg(F.count("*").alias("n"), F.sum(net_amount()).alias("rev")))
    return per.groupBy("date").agg(F.sum("n").cast("bigint").alias("orders"),
                                   F.count("customer_id").alias("buyers"), money_total("rev").alias("revenue"))


def streaming_daily_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Keep a daily orders / buyers / net revenue table current from the order feed."""
    root = _root(spark, source_dir, "daily_sales", root)
    state, staging, versions = (os.path.join(root, p) for p in ("order_state", "_staging", "daily"))

    made: list[tuple[str, str]] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        ids, parts = batch.select("order_id").distinct(), loads.touched_parts(batch)

        def days_of_batch() -> DataFrame:
            stored = loads.current_from_state(spark, state, parts).join(ids, "order_id", "left_semi")
            return stored.select(day("order_date").alias("date")).distinct()

        # the days the batch's orders sat on before the merge, stored before the state is rewritten
        marker = os.path.join(staging, f"touched-{batch_id:012d}")
        if not warehouse.path_exists(spark, os.path.join(marker, "_SUCCESS")):
            # complete means that the merge may have run: a redone batch keeps the days as they were before it
            days_of_batch().write.mode("overwrite").parquet(marker)
        loads.merge_latest(spark, batch, state)
        touched = spark.read.schema("date date").parquet(marker).unionByName(days_of_batch()).distinct()
        days = [r["date"] for r in touched.collect()]  # at most one per calendar day
        table = daily_orders(loads.current_on_days(spark, state, days))
        version = f"v={batch_id:012d}"
        previous = latest_version_dir(spark, versions, before=version)  # a redone batch must not read its own version
        if previous is not None:
            table = spark.read.parquet(previous).where(~F.col("date").isin(days)).unionByName(table)
        table.write.mode("overwrite").parquet(os.path.join(versions, version))
        made.append((marker, os.path.join(versions, version)))
        if len(made) > 2:  # a restart redoes the last batch at most, from the version before it
            for path in made.pop(0):
                loads.remove_own(spark, path)

    run_until_caught_up(order_feed(spark, source_dir).writeStream.foreachBatch(apply),
                        os.path.join(root, "_checkpoint"))
    latest = latest_version_dir(spark, versions)
    if latest is None:
        return spark.createDataFrame([], "date date, orders bigint, buyers bigint, revenue decimal(18,2)")
    return spark.read.parquet(latest).select("date", "orders", "buyers", F.col("revenue").cast(TOTAL))


# --- hourly metric log ------------------------------------------------------

def kept_rows(orders: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Rows that arrived within `lateness_hours` of the order."""
    return orders.where(F.col("created_at") <= F.col("order_date") + F.expr(f"INTERVAL {lateness_hours} HOURS"))


def hourly_metrics(current: DataFrame, dimension: str = "all") -> DataFrame:
    """Completed order count and net revenue per hour window, in long format."""
    per = completed(current).groupBy(F.date_trunc("hour", "order_date").cast("timestamp_ntz").alias("timestamp")).agg(
        F.count("*").cast("double").alias("orders"), F.sum(net_amount()).cast("double").alias("net_revenue"))
    return per.select("timestamp", F.expr("stack(2, 'orders', orders, 'net_revenue', net_revenue)")
                      .alias("metric_name", "metric_value"), F.lit(dimension).alias("dimension"))


def realtime_metrics_batch(orders: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """The metric log computed over a whole table at once."""
    return hourly_metrics(latest_version(kept_rows(orders, lateness_hours), "order_id"))


def realtime_metrics_stream(spark: SparkSession, source_dir: str, root: str | None = None,
                            lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Fill the metric log from the order feed; each hour is appended once it is final."""
    root = _root(spark, source_dir, "realtime_metrics", root)
    kept_path, out_path, progress = (os.path.join(root, p) for p in ("kept", "metrics", "progress"))
    lateness = dt.timedelta(hours=lateness_hours)

    def apply(batch: DataFrame, batch_id: int) -> None:
        warehouse.write_partition(kept_rows(batch, lateness_hours), kept_path, "batch", batch_id)
        mark = batch.agg(F.max("created_at")).first()[0]
        prev_mark, prev_closed = None, None
        if warehouse.path_exists(spark, progress):
            p = spark.read.schema(PROGRESS + ", batch long").parquet(progress).where(F.col("batch") < batch_id).agg(
                F.max("mark"), F.max("closed")).first()
            prev_mark, prev_closed = p[0], p[1]
        if mark is None or (prev_mark is not None and prev_mark > mark):
            mark = prev_mark
        closed = None
        if mark is not None:
            edge = mark - lateness
            closed = edge.replace(minute=0, second=0, microsecond=0)
        if closed is not None and (prev_closed is None or closed > prev_closed):
            kept = spark.read.schema(RAW_ORDERS).parquet(kept_path).select(*COLUMNS)
            in_window = F.col("order_date") < F.lit(closed).cast("timestamp_ntz")
            if prev_closed is not None:
                in_window = in_window & (F.col("order_date") >= F.lit(prev_closed).cast("timestamp_ntz"))
            ids = kept.where(in_window).select("order_id").distinct()
            current = latest_version(kept.join(ids, "order_id", "left_semi"), "order_id").where(in_window)
            warehouse.write_partition(hourly_metrics(current), out_path, "batch", batch_id)
        warehouse.write_partition(spark.createDataFrame([(mark, closed or prev_closed)], PROGRESS), progress,
                                  "batch", batch_id)

    run_until_caught_up(order_feed(spark, source_dir).writeStream.foreachBatch(apply),
                        os.path.join(root, "_checkpoint"))
    if not warehouse.path_exists(spark, out_path):
        return spark.createDataFrame([], METRICS)
    return spark.read.schema(METRICS).parquet(out_path).select("timestamp", "metric_name", "metric_value", "dimension")


# Reference SQL (DuckDB).
STREAMING_ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM raw_orders"

STREAMING_DAILY_SALES_SQL = with_ctes(CURRENT_ORDERS_CTE, body="""
SELECT CAST(order_date AS DATE) AS date, count(*) AS orders, count(DISTINCT customer_id) AS buyers,
       CAST(sum(net_amount) AS DECIMAL(18,2)) AS revenue
FROM completed_orders GROUP BY 1""")

REALTIME_METRICS_SQL = """
WITH kept AS (SELECT * FROM raw_orders WHERE created_at <= order_date + INTERVAL 48 HOUR),
newest AS (SELECT * EXCLUDE (_mx) FROM (
  SELECT *, max(created_at) OVER (PARTITION BY order_id) AS _mx FROM kept) t WHERE created_at = _mx),
d AS (SELECT DISTINCT * FROM newest),
cur AS (SELECT * FROM d WHERE order_id IN (SELECT order_id FROM d GROUP BY 1 HAVING count(*) = 1)),
h AS (SELECT date_trunc('hour', order_date) AS ts, count(*) AS n,
             sum(total_amount - coalesce(discount_amount, 0)) AS rev
      FROM cur WHERE status = 'completed' GROUP BY 1)
SELECT ts AS timestamp, 'orders' AS metric_name, CAST(n AS DOUBLE) AS metric_value, 'all' AS dimension FROM h
UNION ALL
SELECT ts, 'net_revenue', CAST(rev AS DOUBLE), 'all' FROM h
"""
