"""Loads and table maintenance: round trips, reruns, restarts and merges."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from retail_marts.operators.versions import current_orders
from retail_marts.sources import loads, warehouse
from retail_marts.sources.raw import read_raw


def _multiset(df):
    return sorted(tuple("~" if v is None else str(v) for v in r) for r in df.collect())


def test_validate_quarantines_rows_with_nulls(spark, odd_dir, scratch_dir):
    report = loads.validate_raw_orders(spark, odd_dir, scratch_dir)
    raw = read_raw(spark, odd_dir, "raw_orders")
    failing = raw.where(~loads._valid(raw))
    assert report.count() == failing.count()
    assert all(r["null_columns"] for r in report.collect())
    kept = warehouse.read_table(spark, scratch_dir, "raw_orders")
    assert kept.count() + failing.count() == raw.count()


def test_load_dimensions_counts_and_appends(spark, odd_dir, scratch_dir):
    first = {r["table_name"]: r for r in loads.load_dimensions(spark, odd_dir, scratch_dir).collect()}
    for name in ("raw_products", "raw_customers"):
        raw = read_raw(spark, odd_dir, name)
        r = first[name]
        assert r["rows_read"] == raw.count() == r["rows_loaded"] + r["rows_rejected"]
        assert r["rows_loaded"] == raw.where(loads._valid(raw)).count()
    loads.load_dimensions(spark, odd_dir, scratch_dir)
    stored = warehouse.read_table(spark, scratch_dir, "raw_products").count()
    assert stored == 2 * first["raw_products"]["rows_loaded"]


def test_order_history_rerun_and_partial_range(spark, sf0001, scratch_dir):
    full = loads.load_order_history(spark, sf0001, "2025-01-01", "2026-01-01", scratch_dir).first()
    orders_path = os.path.join(scratch_dir, "orders")
    items_path = os.path.join(scratch_dir, "order_items")
    before = _multiset(spark.read.parquet(orders_path))
    items_before = _multiset(spark.read.parquet(items_path))
    again = loads.load_order_history(spark, sf0001, "2025-01-01", "2026-01-01", scratch_dir).first()
    assert full == again
    assert _multiset(spark.read.parquet(orders_path)) == before
    assert _multiset(spark.read.parquet(items_path)) == items_before
    part = loads.load_order_history(spark, sf0001, "2025-03-01", "2025-03-31", scratch_dir).first()
    assert 0 < part["orders_loaded"] < full["orders_loaded"]
    assert _multiset(spark.read.parquet(orders_path)) == before
    raw = read_raw(spark, sf0001, "raw_orders")
    in_range = raw.where(F.to_date("order_date").between("2025-01-01", "2026-01-01"))
    assert full["orders_loaded"] == in_range.where(loads._valid(raw)).count()
    assert full["orders_rejected"] == in_range.where(~loads._valid(raw)).count()


def test_incremental_load_survives_a_stop(spark, odd_dir, scratch_dir):
    raw = read_raw(spark, odd_dir, "raw_orders")
    stamps = sorted(r[0] for r in raw.select("created_at").distinct().collect())
    mid = stamps[len(stamps) // 2]
    loads.incremental_order_load(spark, odd_dir, mid, scratch_dir)
    # a run that wrote its rows but stopped before moving the checkpoint is simply redone
    data = os.path.join(scratch_dir, "orders")
    rows = raw.where((F.col("created_at") > F.lit(mid)) & (F.col("created_at") <= F.lit(stamps[-1])))
    warehouse.write_partition(rows, data, "batch_from", loads.batch_name(mid))
    out = loads.incremental_order_load(spark, odd_dir, None, scratch_dir)
    assert _multiset(out) == _multiset(raw)
    assert _multiset(loads.incremental_order_load(spark, odd_dir, None, scratch_dir)) == _multiset(raw)


def test_upsert_equals_current_orders_in_any_batch_order(spark, odd_dir, scratch_dir):
    raw = read_raw(spark, odd_dir, "raw_orders")
    want = _multiset(current_orders(raw))
    assert _multiset(loads.upsert_orders(spark, odd_dir, scratch_dir)) == want
    state = os.path.join(scratch_dir, "state2")
    month = F.date_format("created_at", "yyyy-MM")
    months = [r[0] for r in raw.select(month).distinct().orderBy(F.desc(month)).collect()]
    for m in months:
        loads.merge_latest(spark, raw.where(month == F.lit(m)), state)
    loads.merge_latest(spark, raw.where(month == F.lit(months[-1])), state)
    assert _multiset(loads.current_from_state(spark, state)) == want


def test_partitioned_write_round_trip_and_month_replace(spark, sf0001, scratch_dir):
    out = loads.partitioned_order_write(spark, sf0001, scratch_dir)
    raw = read_raw(spark, sf0001, "raw_orders")
    expect = raw.withColumn("order_month", (F.year("order_date") * 100 + F.month("order_date")).cast("int"))
    assert _multiset(out) == _multiset(expect)
    path = os.path.join(scratch_dir, "orders_by_month")
    months = sorted(n for n in os.listdir(path) if n.startswith("order_month="))
    assert len(months) == expect.select("order_month").distinct().count()
    again = loads.partitioned_order_write(spark, sf0001, scratch_dir, months=[202503])
    assert _multiset(again) == _multiset(expect)
    plan = spark.read.parquet(path).where(F.col("order_month") == 202503)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "202503" in plan
