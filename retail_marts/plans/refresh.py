"""The daily refresh: rebuild the six marts from the raw tables.

Order matters only for the forecast, which reads the stored daily sales.
Four marts are replaced whole, the customer 360 gains one stamped snapshot
per as-of date, and the forecast is replaced only when there are at least two
sales days, so an empty load never wipes the last good forecast.

Each step recomputes from the raw tables and overwrites its output, so
rerunning a run (including after a stop midway) leaves the same tables.
Customer snapshots that are made on their own are kept for each run time.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, day
from ..operators import anomalies, churn, cohorts, customers, forecast, products, sales
from ..operators.versions import current_orders
from ..session import stored
from ..sources import warehouse
from ..sources.loads import batch_name, default_root
from ..sources.raw import raw_customers, raw_order_items, raw_orders
from ..sources.schemas import DWH_CUSTOMER_360, RAW_ORDERS

AS_OF = dt.date(2026, 1, 2)
EARLIER_RUN, LATER_RUN = dt.datetime(2025, 12, 2, 6), dt.datetime(2026, 1, 2, 6)


def _root(spark: SparkSession, root: str | None, source_dir: str) -> str:
    """The warehouse root: given, or a folder of the shared storage keyed by the source."""
    return root or default_root(spark, source_dir)


def _stamp(run_ts: dt.datetime | None) -> dt.datetime:
    return (run_ts or dt.datetime.now()).replace(microsecond=0)


def _lit_ts(ts: dt.datetime):
    return F.lit(ts).cast("timestamp_ntz")


def daily_sales_refresh(spark: SparkSession, source_dir: str, root: str | None = None,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """Replace stg_daily_sales and return the stored rows."""
    root = _root(spark, root, source_dir)
    cur = current_orders(raw_orders(spark, source_dir))
    daily = sales.daily_sales(cur, raw_order_items(spark, source_dir))
    warehouse.replace(daily.withColumn("updated_at", _lit_ts(_stamp(run_ts))), root, "stg_daily_sales")
    return warehouse.read_table(spark, root, "stg_daily_sales")


def customer_360_refresh(spark: SparkSession, source_dir: str, as_of=AS_OF, root: str | None = None,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """Append this run's stamped customer snapshot and return it; the same run time replaces its own."""
    run_ts = run_ts or dt.datetime.now()
    rows = customers.customer_360(current_orders(raw_orders(spark, source_dir)), as_of)
    return _customer_snapshot(rows, as_of, _root(spark, root, source_dir), run_ts, batch_name(run_ts))


def customer_snapshot_changes(spark: SparkSession, source_dir: str, earlier_run=EARLIER_RUN, later_run=LATER_RUN,
                              root: str | None = None) -> DataFrame:
    """Stores the snapshots of two runs and compares them: who came, left, changed segment, orders or spend.

    A run sees only the rows loaded before it, and looks at its own date.
    """
    root = _root(spark, root, source_dir)
    for run in {earlier_run, later_run}:
        known = raw_orders(spark, source_dir).where(F.col("created_at") < _lit_ts(run))
        _customer_snapshot(customers.customer_360(current_orders(known), run.date()), run.date(), root, run, batch_name(run))
    return customers.snapshot_changes(*(_stored_snapshot(spark, root, batch_name(run)) for run in (earlier_run, later_run)))


def customer_360_enriched(spark: SparkSession, source_dir: str, as_of=AS_OF, root: str | None = None,
                          run_ts: dt.datetime | None = None) -> DataFrame:
    """The customer snapshot with favourite category and churn probability, from what was known on `as_of`."""
    current = stored(current_orders(raw_orders(spark, source_dir)).where(day("order_date") <= F.lit(as_date(as_of))))
    rows = customers.customer_360(
        current, as_of, customers.favorite_category(current, raw_order_items(spark, source_dir)),
        churn.churn_probability(current, raw_customers(spark, source_dir), as_of))
    return _customer_snapshot(rows, as_of, _root(spark, root, source_dir), run_ts, f"{as_date(as_of)}-enriched")


def _customer_snapshot(rows: DataFrame, as_of, root: str, run_ts: dt.datetime | None, run_id: str) -> DataFrame:
    """Stores the snapshot of one run, in place of an earlier one with its run_id, and returns it."""
    spark = rows.sparkSession
    warehouse.append_snapshot(rows.withColumn("updated_at", _lit_ts(_stamp(run_ts))), root,
                              "dwh_customer_360", run_id, as_date(as_of))
    return _stored_snapshot(spark, root, run_id)


def _stored_snapshot(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    stored = warehouse.read_table(spark, root, "dwh_customer_360")
    return stored.where(F.col("run_id") == run_id).select(*DWH_CUSTOMER_360.fieldNames())


def product_performance_refresh(spark: SparkSession, source_dir: str, root: str | None = None,
                                run_ts: dt.datetime | None = None) -> DataFrame:
    root = _root(spark, root, source_dir)
    rows = products.product_performance(current_orders(raw_orders(spark, source_dir)),
                                        raw_order_items(spark, source_dir))
    warehouse.replace(rows.withColumn("updated_at", _lit_ts(_stamp(run_ts))), root, "dwh_product_performance")
    return warehouse.read_table(spark, root, "dwh_product_performance")


def cohort_retention_refresh(spark: SparkSession, source_dir: str, root: str | None = None,
                             run_ts: dt.datetime | None = None) -> DataFrame:
    root = _root(spark, root, source_dir)
    rows = cohorts.cohort_retention(current_orders(raw_orders(spark, source_dir)))
    warehouse.replace(rows.withColumn("updated_at", _lit_ts(_stamp(run_ts))), root, "cohort_retention")
    return warehouse.read_table(spark, root, "cohort_retention")


def order_anomalies_refresh(spark: SparkSession, source_dir: str, as_of=AS_OF, threshold: float = 3.0,
                            days: int = 1, root: str | None = None,
                            run_ts: dt.datetime | None = None) -> DataFrame:
    root = _root(spark, root, source_dir)
    near = anomalies.orders_near(raw_orders(spark, source_dir), as_of, days)
    rows = anomalies.order_anomalies(current_orders(near), as_of, threshold, days)
    warehouse.replace(rows.withColumn("detected_at", _lit_ts(_stamp(run_ts))), root, "dwh_order_anomalies")
    return warehouse.read_table(spark, root, "dwh_order_anomalies")


def _write_forecast(spark: SparkSession, daily: DataFrame, root: str, run_ts: dt.datetime,
                    model: str = "seasonal") -> bool:
    """Replace the stored forecast unless the series has fewer than two days."""
    series = daily.select("date", "total_revenue")
    if series.limit(2).count() < 2:
        return False
    rows = forecast.demand_forecast(series, (), model=model)
    warehouse.replace(rows.withColumn("created_at", _lit_ts(run_ts)), root, "dwh_demand_forecast")
    return True


def demand_forecast_refresh(spark: SparkSession, source_dir: str, root: str | None = None,
                            run_ts: dt.datetime | None = None) -> DataFrame:
    """Forecast 30 days of net revenue; keep the stored forecast on empty input."""
    root = _root(spark, root, source_dir)
    cur = current_orders(raw_orders(spark, source_dir))
    daily = stored(sales.daily_sales(cur, raw_order_items(spark, source_dir)).select("date", "total_revenue"))
    if not _write_forecast(spark, daily, root, _stamp(run_ts)) and not warehouse.path_exists(
            spark, warehouse.table_path(root, "dwh_demand_forecast")):
        warehouse.create_tables(spark, root, ["dwh_demand_forecast"])
    return warehouse.read_table(spark, root, "dwh_demand_forecast")


def refresh_marts(spark: SparkSession, source_dir: str, as_of=AS_OF, root: str | None = None,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild all six marts for one as-of date and return (table_name, row_count)."""
    root = _root(spark, root, source_dir)
    as_of = as_date(as_of)
    stamp = _stamp(run_ts)
    warehouse.create_tables(spark, root)
    items = raw_order_items(spark, source_dir)
    # one dedup shuffle for all five marts: stage the current orders in the
    # shared folder (this also cuts the lineage the marts would each replay)
    staged = os.path.join(root, "_stage", "current_orders")
    current_orders(raw_orders(spark, source_dir)).write.mode("overwrite").parquet(staged)
    cur = spark.read.schema(RAW_ORDERS).parquet(staged)

    run_id = as_of.isoformat()

    def sales_and_forecast() -> None:
        daily = sales.daily_sales(cur, items)
        warehouse.replace(daily.withColumn("updated_at", _lit_ts(stamp)), root, "stg_daily_sales")
        _write_forecast(spark, warehouse.read_table(spark, root, "stg_daily_sales"), root, stamp)

    def customer_snapshot() -> None:
        c360 = customers.customer_360(cur, as_of)
        warehouse.append_snapshot(c360.withColumn("updated_at", _lit_ts(stamp)), root, "dwh_customer_360", run_id, as_of)

    def product_classes() -> None:
        perf = products.product_performance(cur, items)
        warehouse.replace(perf.withColumn("updated_at", _lit_ts(stamp)), root, "dwh_product_performance")

    def retention() -> None:
        ret = cohorts.cohort_retention(cur)
        warehouse.replace(ret.withColumn("updated_at", _lit_ts(stamp)), root, "cohort_retention")

    def unusual_orders() -> None:
        anom = anomalies.order_anomalies(cur, as_of)
        warehouse.replace(anom.withColumn("detected_at", _lit_ts(stamp)), root, "dwh_order_anomalies")

    # Only the forecast needs another mart; the rest runs side by side and fills the gaps between stages.
    marts = (product_classes, sales_and_forecast, customer_snapshot, retention, unusual_orders)
    with ThreadPoolExecutor(len(marts)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(mart)) for mart in marts]:
            done.result()

    counts = []
    for name in ("stg_daily_sales", "dwh_customer_360", "dwh_product_performance", "cohort_retention",
                 "dwh_order_anomalies", "dwh_demand_forecast"):
        t = warehouse.read_table(spark, root, name)
        if name == "dwh_customer_360":
            t = t.where(F.col("run_id") == run_id)
        counts.append(t.agg(F.count("*").cast("bigint").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
