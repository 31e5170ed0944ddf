"""Stored tables after empty input, vanished rows, restarts and unusual keys. All orders are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_marts.operators import quality
from retail_marts.plans import refresh
from retail_marts.sources import loads, warehouse
from retail_marts.sources.schemas import RAW_ORDER_ITEMS, RAW_ORDERS
from retail_marts.streaming import jobs as streams

NOON = dt.datetime(2025, 3, 1, 12)


def order(order_id="ORD2025030100000001", placed=NOON, loaded=None, status="completed", total="10.00"):
    return (order_id, "CUST000000009", placed, status, total, "0.00", "0.00", "card", "Town", "Spain", "mobile",
            "direct", loaded or placed)


@pytest.fixture()
def shop(spark, scratch_dir):
    """Writes raw orders, and one line for each, into a source folder and returns its path."""
    def write(*orders):
        text = ", ".join(f"{f.name} {'string' if 'decimal' in f.dataType.simpleString() else f.dataType.simpleString()}"
                         for f in RAW_ORDERS)
        rows = warehouse.conform(spark.createDataFrame(list(orders), text), RAW_ORDERS)
        items = rows.select("order_id", F.lit("PROD00001").alias("product_id"), F.lit("Cup").alias("product_name"),
                            F.lit("Home").alias("category"), F.lit("Kitchen").alias("subcategory"),
                            F.lit("Own").alias("brand"), F.lit(1).alias("quantity"),
                            F.col("total_amount").alias("unit_price"), F.col("total_amount").alias("total_price"),
                            "created_at")
        source = os.path.join(scratch_dir, "source")
        rows.write.mode("overwrite").parquet(f"{source}/raw_orders.parquet")
        warehouse.conform(items, RAW_ORDER_ITEMS).write.mode("overwrite").parquet(f"{source}/raw_order_items.parquet")
        return source
    return write


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_refresh_keeps_forecast_and_other_snapshots_without_completed_orders(spark, shop, scratch_dir):
    root = os.path.join(scratch_dir, "marts")
    days = [order(f"ORD2025030{d}00000001", dt.datetime(2025, 3, d, 12)) for d in range(1, 6)]
    first = counts(refresh.refresh_marts(spark, shop(*days), "2025-03-05", root))
    assert first["dwh_customer_360"] == 1 and first["stg_daily_sales"] == 5 and first["dwh_demand_forecast"] == 30
    assert counts(refresh.refresh_marts(spark, shop(*days), "2025-03-05", root)) == first
    source = shop(order(status="cancelled"))
    empty = counts(refresh.refresh_marts(spark, source, "2025-03-06", root))
    assert empty == dict.fromkeys(first, 0) | {"dwh_demand_forecast": 30}
    assert refresh.customer_360_refresh(spark, source, "2025-03-07", root).count() == 0
    kept = warehouse.read_table(spark, root, "dwh_customer_360")
    assert [r["run_id"] for r in kept.collect()] == ["2025-03-05"]


def test_refresh_of_a_fresh_root_without_completed_orders(spark, shop, scratch_dir):
    made = counts(refresh.refresh_marts(spark, shop(order(status="cancelled")), "2025-03-06", f"{scratch_dir}/marts"))
    assert len(made) == 6 and not any(made.values())


def test_cutoffs_within_one_second_and_an_earlier_restart(spark, shop, scratch_dir):
    stamps = [NOON + dt.timedelta(microseconds=m) for m in (0, 100, 200, 300)]
    source, root = shop(*[order(f"ORD202503010000000{i}", loaded=s) for i, s in enumerate(stamps)]), f"{scratch_dir}/load"
    for cutoff in stamps[:3]:
        loads.incremental_order_load(spark, source, cutoff, root)
    # a run that stored its rows stopped before it moved the checkpoint; the next one has an earlier cutoff, and no rows
    rows = spark.read.parquet(f"{source}/raw_orders.parquet").where(F.col("created_at") > F.lit(stamps[2]))
    warehouse.write_partition(rows, f"{root}/orders", "batch_from", loads.batch_name(stamps[2]))
    loads.incremental_order_load(spark, source, stamps[2] + dt.timedelta(microseconds=50), root)
    loaded = loads.incremental_order_load(spark, source, None, root)
    assert sorted(r["created_at"] for r in loaded.collect()) == stamps


def test_history_load_empties_days_that_vanished(spark, shop, scratch_dir):
    root, later = f"{scratch_dir}/history", NOON + dt.timedelta(days=1)
    assert loads.load_order_history(spark, shop(order()), "2024-01-01", "2024-01-02", root).first()["orders_loaded"] == 0
    both = shop(order(), order("ORD2025030200000001", later))
    assert loads.load_order_history(spark, both, "2025-03-01", "2025-03-02", root).first()["items_loaded"] == 2
    loads.load_order_history(spark, shop(order()), "2025-03-01", "2025-03-02", root)
    for name in ("orders", "order_items"):
        assert spark.read.parquet(f"{root}/{name}").select("order_id").collect() == [("ORD2025030100000001",)]


def test_full_rewrite_drops_months_that_vanished(spark, shop, scratch_dir):
    both = shop(order(), order("ORD2025040200000001", dt.datetime(2025, 4, 2)))
    assert loads.partitioned_order_write(spark, both, scratch_dir).count() == 2
    assert loads.partitioned_order_write(spark, shop(order()), scratch_dir).count() == 1


def test_malformed_id_after_well_formed_ones(spark, shop, scratch_dir):
    state = f"{scratch_dir}/state"
    for key in ("ORD2025030100000001", "odd-1"):
        loads.merge_latest(spark, spark.read.parquet(f"{shop(order(key))}/raw_orders.parquet"), state)
    assert loads.current_from_state(spark, state).count() == 2


@pytest.mark.parametrize("step", ["write_partition", "path_exists"])
def test_a_merge_that_stops_loses_no_row(spark, shop, scratch_dir, monkeypatch, step):
    """The stop comes before or within the write of the list that makes new folders valid."""
    state, later = f"{scratch_dir}/state", NOON + dt.timedelta(days=1)
    first = spark.read.parquet(f"{shop(order(), order('ORD2025030100000002'))}/raw_orders.parquet")
    loads.merge_latest(spark, first, state)
    second = spark.read.parquet(f"{shop(order(status='cancelled', loaded=later))}/raw_orders.parquet")
    with monkeypatch.context() as patch:
        def stop(df, path, column, value):
            if step == "path_exists":  # the files are there, but not the mark of a finished write
                df.write.parquet(f"{path}/{column}={value}")
                os.remove(f"{path}/{column}={value}/_SUCCESS")
            raise InterruptedError
        patch.setattr(warehouse, "write_partition", stop)
        with pytest.raises(InterruptedError):
            loads.merge_latest(spark, second, state)
    assert {r["status"] for r in loads.current_from_state(spark, state).collect()} == {"completed"}
    loads.merge_latest(spark, second, state)
    assert {r["order_id"][-1]: r["status"] for r in loads.current_from_state(spark, state).collect()} == {
        "1": "cancelled", "2": "completed"}


def test_snapshots_are_kept_for_each_run(spark, shop, scratch_dir):
    root, runs = f"{scratch_dir}/marts", [dt.datetime(2025, 3, 5, hour) for hour in (6, 9)]
    refresh.customer_360_refresh(spark, shop(order()), "2025-03-05", root, runs[0])
    source = shop(order(), order("ORD2025030100000002"))
    for _ in range(2):
        refresh.customer_360_refresh(spark, source, "2025-03-05", root, runs[1])
    refresh.refresh_marts(spark, source, "2025-03-05", root)
    kept = warehouse.read_table(spark, root, "dwh_customer_360").collect()
    assert sorted((r["total_orders"], r["as_of"]) for r in kept) == [(1, dt.date(2025, 3, 5))] + [(2, dt.date(2025, 3, 5))] * 2
    assert [r["total_orders"] for r in kept if r["updated_at"] == runs[0]] == [1]


def test_changes_between_the_snapshots_of_two_runs(spark, shop, scratch_dir):
    morning, evening = dt.datetime(2025, 3, 2, 6), dt.datetime(2025, 3, 2, 20)
    source = shop(order(), order("ORD2025030100000002", loaded=morning), order(status="cancelled", loaded=evening))

    def changes(earlier, later):
        return [tuple(r)[1:] for r in refresh.customer_snapshot_changes(spark, source, earlier, later, scratch_dir).collect()]

    noon, night = dt.datetime(2025, 3, 2, 12), dt.datetime(2025, 3, 3)
    assert changes(morning, noon) == [("New Customers", "At Risk", 1, Decimal("10.00"))]
    assert changes(noon, night) == [("At Risk", "New Customers", -1, Decimal("-10.00"))]
    assert changes(NOON, noon) == [(None, "At Risk", 2, Decimal("20.00"))] and changes(noon, noon) == []
    assert warehouse.read_table(spark, scratch_dir, "dwh_customer_360").select("run_id").distinct().count() == 3


def test_an_order_loaded_just_before_its_date(spark, shop):
    source = shop(order(loaded=NOON - dt.timedelta(milliseconds=5)))
    assert quality.late_arrival_report(spark.read.parquet(f"{source}/raw_orders.parquet")).first()["max_lag_hours"] == -1


def test_rows_a_microsecond_apart_are_different(spark, shop, scratch_dir):
    source = shop(order(), order(loaded=NOON + dt.timedelta(microseconds=1)), order())
    assert streams.streaming_order_dedup(spark, source, f"{scratch_dir}/dedup").count() == 2


def test_metrics_without_a_closed_window_or_kept_rows(spark, shop, scratch_dir):
    assert streams.realtime_metrics_stream(spark, shop(order()), f"{scratch_dir}/a").count() == 0
    late = order(loaded=NOON + dt.timedelta(days=9))
    assert streams.realtime_metrics_stream(spark, shop(late), f"{scratch_dir}/b").count() == 0


def test_daily_sales_redoes_a_batch_whose_table_was_written(spark, shop, scratch_dir):
    first, root = order(), f"{scratch_dir}/daily"
    later = NOON + dt.timedelta(days=1)
    streams.streaming_daily_sales(spark, shop(first, order("ORD2025030100000002")), root)
    source = shop(order(status="cancelled", loaded=later), order("ORD2025030200000001", later))
    want = [(NOON.date(), 1), (later.date(), 1)]
    assert sorted(streams.streaming_daily_sales(spark, source, root).select("date", "orders").collect()) == want
    commits = f"{root}/_checkpoint/commits"  # the stop: the last batch is stored, but not marked as done
    for name in ("1", ".1.crc"):
        os.remove(f"{commits}/{name}")
    assert sorted(streams.streaming_daily_sales(spark, source, root).select("date", "orders").collect()) == want


def test_sources_with_a_scheme_keep_their_key(monkeypatch, tmp_path):
    key = loads.source_key("s3://shop/raw")
    monkeypatch.chdir(tmp_path)
    assert loads.source_key("s3://shop/raw") == key


def test_lines_are_shuffled_once(spark, shop):
    from retail_marts.operators.products import monthly_product_sales
    source = shop(order())
    current = spark.read.parquet(f"{source}/raw_orders.parquet")
    items = spark.read.parquet(f"{source}/raw_order_items.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = monthly_product_sales(current, items)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(order_id" in line]
    assert len(exchanges) == 2  # one for the orders, one for the lines
