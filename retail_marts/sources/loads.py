"""Loading landed files into the typed warehouse tables.

All loads read the source with its declared schema, bind columns by name and
count rows with `DataFrame.observe`, so the totals come from the write itself
rather than from a second pass. Rows with a missing value never reach a typed
table; they go, whole, to a quarantine folder per table.

Rerun safety:

* `load_order_history` writes day partitions with dynamic overwrite, so a
  rerun of a date range replaces exactly the days it loads;
* `incremental_order_load` writes each run under the checkpoint it started
  from, and moves the checkpoint (an append-only log) only after the rows are
  committed; a restart rewrites the same partition, so nothing is lost or
  loaded twice;
* `merge_latest` (upserts) partitions state by the order month embedded in the
  order id, so a day's batch rewrites only the few months it touches.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..functions.dates import as_date, day, month_key, on_days
from ..session import storage_path
from . import warehouse
from .raw import read_raw
from .schemas import RAW_ORDERS

LOG = logging.getLogger(__name__)

# Which folder holds each partition of the merged orders.
FOLDERS = "part string, folder string"


def source_key(source_dir: str) -> str:
    """Short stable name for a source folder, so state of different sources never mixes."""
    place = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def default_root(spark: SparkSession, source_dir: str, area: str = "warehouse") -> str:
    return storage_path(spark, area, source_key(source_dir))


def _valid(df: DataFrame) -> F.Column:
    return ~reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])


def _count_on_write(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


def validate_raw_orders(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine raw order rows with nulls and pass the rest to the typed raw_orders table.

    Returns one row per failing raw row: order_id, created_at and the names of
    its null columns in table order.
    """
    root = root or default_root(spark, source_dir)
    raw = read_raw(spark, source_dir, "raw_orders")
    ok = _valid(raw)
    quarantine = os.path.join(root, "quarantine", "raw_orders")
    raw.where(~ok).write.mode("overwrite").parquet(quarantine)
    warehouse.replace(raw.where(ok), root, "raw_orders")
    failed = spark.read.schema(RAW_ORDERS).parquet(quarantine)
    return failed.select("order_id", "created_at", warehouse.null_columns(failed).alias("null_columns"))


def load_dimensions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Append valid product and customer rows to the typed tables; quarantine the rest."""
    root = root or default_root(spark, source_dir)
    report = []
    for name in ("raw_products", "raw_customers"):
        rows = read_raw(spark, source_dir, name)
        ok = _valid(rows)
        good, good_obs = _count_on_write(rows.where(ok), f"{name}-loaded-{uuid.uuid4().hex}")
        bad, bad_obs = _count_on_write(rows.where(~ok), f"{name}-rejected-{uuid.uuid4().hex}")
        warehouse.append(good, root, name)
        bad.write.mode("append").parquet(os.path.join(root, "quarantine", name))
        loaded, rejected = _rows(good_obs), _rows(bad_obs)
        LOG.info("%s: %d rows loaded, %d rejected", name, loaded, rejected)
        report.append((name, loaded + rejected, loaded, rejected))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_loaded bigint, "
                                         "rows_rejected bigint")


def load_order_history(spark: SparkSession, source_dir: str, start="2025-01-01", end="2026-01-01",
                       root: str | None = None) -> DataFrame:
    """Replace the inclusive date range [start, end] in the warehouse orders and lines tables.

    Both tables are partitioned by order_day (a line takes the day of its
    order), and written with dynamic partition overwrite, so days outside the
    range are untouched and a rerun gives the same tables.
    """
    root = root or default_root(spark, source_dir)
    start, end = as_date(start), as_date(end)
    orders = read_raw(spark, source_dir, "raw_orders")
    items = read_raw(spark, source_dir, "raw_order_items")
    in_range = orders.where(day("order_date").between(F.lit(start), F.lit(end))).withColumn(
        "order_day", day("order_date"))
    ok = _valid(orders)
    # observe above the range exchange: its sampling pass must not be counted
    good, good_obs = _count_on_write(in_range.where(ok).repartitionByRange("order_day", "order_id"),
                                     f"orders-{uuid.uuid4().hex}")
    bad, bad_obs = _count_on_write(in_range.where(~ok), f"rejected-{uuid.uuid4().hex}")
    dynamic = {"partitionOverwriteMode": "dynamic"}
    good.write.mode("overwrite").options(**dynamic).partitionBy("order_day").parquet(os.path.join(root, "orders"))
    bad.write.mode("overwrite").options(**dynamic).partitionBy("order_day").parquet(
        os.path.join(root, "quarantine", "orders"))
    by_day = StructType([*RAW_ORDERS.fields, StructField("order_day", DateType())])
    _empty_days(spark, os.path.join(root, "orders"), in_range.where(ok), start, end)
    loaded_orders = spark.read.schema(by_day).parquet(os.path.join(root, "orders")).where(
        F.col("order_day").between(F.lit(start), F.lit(end)))
    order_days = loaded_orders.groupBy("order_id").agg(F.min("order_day").alias("order_day"))
    lines = items.where(_valid(items)).join(order_days, "order_id", "inner")
    lines, line_obs = _count_on_write(lines.repartitionByRange("order_day", "order_id"), f"lines-{uuid.uuid4().hex}")
    lines.write.mode("overwrite").options(**dynamic).partitionBy("order_day").parquet(
        os.path.join(root, "order_items"))
    _empty_days(spark, os.path.join(root, "quarantine", "orders"), in_range.where(~ok), start, end)
    _empty_days(spark, os.path.join(root, "order_items"), lines, start, end)
    return spark.createDataFrame(
        [(start, end, _rows(good_obs), _rows(line_obs), _rows(bad_obs))],
        "start_date date, end_date date, orders_loaded bigint, items_loaded bigint, orders_rejected bigint")


def _empty_days(spark: SparkSession, path: str, rows: DataFrame, start: dt.date, end: dt.date) -> None:
    """Empty the stored days of the range for which `rows` has none; at most one folder per calendar day."""
    fresh = {str(r[0]) for r in rows.select("order_day").distinct().collect()}
    for name in warehouse.partition_values(spark, path, "order_day"):
        if str(start) <= name <= str(end) and name not in fresh:
            warehouse.write_partition(rows.drop("order_day").limit(0), path, "order_day", name)


def _checkpoint(spark: SparkSession, log: str):
    if not warehouse.path_exists(spark, log):
        return None
    row = spark.read.parquet(log).agg(F.max("cutoff").alias("c")).first()
    return row["c"] if row else None


def batch_name(since: dt.datetime | None) -> str:
    """Name of the partition with the rows loaded after checkpoint `since`, to the microsecond."""
    return since.strftime("%Y%m%dT%H%M%S_%f") if since is not None else "start"


def incremental_order_load(spark: SparkSession, source_dir: str, cutoff: dt.datetime | None = None,
                           root: str | None = None) -> DataFrame:
    """Append raw_orders rows with created_at in (checkpoint, cutoff] and return the loaded table.

    The rows go to the partition named after the checkpoint the run started
    from; the checkpoint log gains the cutoff only after that write commits.
    A run that stops before that point is simply redone by the next run.
    """
    root = root or default_root(spark, source_dir, "incremental")
    data, log = os.path.join(root, "orders"), os.path.join(root, "checkpoints")
    raw = read_raw(spark, source_dir, "raw_orders")
    if cutoff is None:
        cutoff = raw.agg(F.max("created_at")).first()[0]
    since = _checkpoint(spark, log)
    if cutoff is not None and (since is None or cutoff > since):
        rows = raw.where(F.col("created_at") <= F.lit(cutoff).cast("timestamp_ntz"))
        if since is not None:
            rows = rows.where(F.col("created_at") > F.lit(since).cast("timestamp_ntz"))
        warehouse.write_partition(rows, data, "batch_from", batch_name(since))
        spark.createDataFrame([(cutoff,)], "cutoff timestamp_ntz").write.mode("append").parquet(log)
    if not warehouse.path_exists(spark, data):
        return spark.createDataFrame([], RAW_ORDERS)
    return spark.read.schema(RAW_ORDERS).parquet(data).select(*RAW_ORDERS.fieldNames())


def state_partition(order_id: F.Column, buckets: int = 64) -> F.Column:
    """Order month embedded in a well-formed id (yyyyMM), else a hash bucket."""
    return F.when(order_id.rlike(r"^ORD[0-9]{6}"), F.substring(order_id, 4, 6)).otherwise(
        F.concat(F.lit("h"), F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("string")))


def touched_parts(batch: DataFrame) -> list[str]:
    """State partitions that hold the orders of a batch; at most one per month and hash bucket."""
    return [r[0] for r in batch.select(state_partition(F.col("order_id"))).distinct().collect()]


def latest_rows(df: DataFrame, key: str = "order_id", version: str = "created_at") -> DataFrame:
    """All distinct rows at each key's latest stamp (ties kept, so a conflict stays visible)."""
    w = Window.partitionBy(key)
    return (df.withColumn("_mx", F.max(version).over(w)).where(F.col(version) == F.col("_mx"))
            .drop("_mx").distinct())


def valid_folders(spark: SparkSession, state_path: str) -> tuple[int, dict[str, str]]:
    """Number of the last finished merge, and for each state partition the folder that holds it since."""
    lists = os.path.join(state_path, "lists")
    for number in sorted(map(int, warehouse.partition_values(spark, lists, "merge")), reverse=True):
        path = os.path.join(lists, f"merge={number}")
        if warehouse.path_exists(spark, os.path.join(path, "_SUCCESS")):
            return number, {r["part"]: r["folder"] for r in spark.read.schema(FOLDERS).parquet(path).collect()}
    return 0, {}


def state_rows(spark: SparkSession, state_path: str, parts: Iterable[str] | None = None) -> DataFrame:
    """Merged order rows, with `parts` only those of these partitions."""
    folders = valid_folders(spark, state_path)[1]
    paths = [os.path.join(state_path, folders[p], f"_part={p}") for p in (folders if parts is None else parts) if p in folders]
    return spark.read.schema(RAW_ORDERS).parquet(*paths) if paths else spark.createDataFrame([], RAW_ORDERS)


def merge_latest(spark: SparkSession, batch: DataFrame, state_path: str) -> None:
    """Merge a batch of order rows into the state keyed by order_id.

    The state keeps every distinct row at each order's latest stamp. A merge
    reads only the partitions that its batch touches and writes them to a new
    folder. They count from the moment that a new list of valid folders is
    complete; until then readers and reruns see the state as it was, so a stop
    at any point loses no row. The reduction is idempotent and doesn't depend on
    order, so reapplying or reordering batches changes nothing.

    Folders that no list names any more are left for the storage's retention.
    """
    parts = touched_parts(batch)
    if not parts:
        return
    number, folders = valid_folders(spark, state_path)
    merged = latest_rows(state_rows(spark, state_path, parts).unionByName(batch.select(*RAW_ORDERS.fieldNames())))
    folder = f"rows-{uuid.uuid4().hex}"
    merged.withColumn("_part", state_partition(F.col("order_id"))).write.partitionBy("_part").parquet(
        os.path.join(state_path, folder))
    valid = spark.createDataFrame(list((folders | dict.fromkeys(parts, folder)).items()), FOLDERS)
    warehouse.write_partition(valid.coalesce(1), os.path.join(state_path, "lists"), "merge", number + 1)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created in the same run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def current_from_state(spark: SparkSession, state_path: str, parts: Iterable[str] | None = None) -> DataFrame:
    """Orders whose latest stamp holds exactly one distinct row; with `parts`, only those of these partitions."""
    n = F.count("*").over(Window.partitionBy("order_id"))
    return state_rows(spark, state_path, parts).withColumn("_n", n).where(F.col("_n") == 1).drop("_n")


def current_on_days(spark: SparkSession, state_path: str, days: list[dt.date]) -> DataFrame:
    """Current orders placed on one of `days`.

    A scan of the order dates, with the span of the days pushed down, names the
    partitions that hold such orders; only those are read whole.
    """
    if not days:
        return spark.createDataFrame([], RAW_ORDERS)
    wanted = on_days("order_date", min(days), max(days) + dt.timedelta(days=1)) & day("order_date").isin(days)
    return current_from_state(spark, state_path, touched_parts(state_rows(spark, state_path).where(wanted))).where(wanted)


def upsert_orders(spark: SparkSession, source_dir: str, root: str | None = None,
                  batch_period: str = "month") -> DataFrame:
    """Merge raw_orders into a one-row-per-order table, batch by batch, and return it.

    Batches are the rows loaded on each calendar day (created_at). Because the
    merge is associative, consecutive day batches may be merged together;
    `batch_period` ("day" or "month") sets how many go into one merge.
    """
    root = root or default_root(spark, source_dir, "upsert")
    state = os.path.join(root, "state")
    raw = read_raw(spark, source_dir, "raw_orders")
    loaded = raw.where("created_at IS NOT NULL").select(F.date_trunc(batch_period, "created_at").cast("date").alias("first"))
    for (first,) in loaded.distinct().orderBy("first").collect():
        after = first + dt.timedelta(days=1) if batch_period == "day" else (first + dt.timedelta(days=31)).replace(day=1)
        merge_latest(spark, raw.where(on_days("created_at", first, after)), state)
    return current_from_state(spark, state)


def partitioned_order_write(spark: SparkSession, source_dir: str, root: str | None = None,
                            months: list[int] | None = None) -> DataFrame:
    """Write raw_orders partitioned by order_month, sorted by (order_date, order_id); read it back.

    With `months`, only those months are rewritten and the others are kept;
    without, the table is rewritten whole and months gone from the source go.
    """
    root = root or default_root(spark, source_dir)
    path = os.path.join(root, "orders_by_month")
    rows = read_raw(spark, source_dir, "raw_orders").withColumn("order_month", month_key("order_date"))
    if months:
        rows = rows.where(F.col("order_month").isin(list(months)))
    warehouse.write_clustered(rows, path, "order_month", ["order_date", "order_id"], replace_partitions=bool(months))
    return spark.read.parquet(path).select(*RAW_ORDERS.fieldNames(), F.col("order_month").cast("int"))
