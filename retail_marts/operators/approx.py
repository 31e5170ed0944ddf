"""Approximate answers where exact ones cost more than they are worth.

* distinct buyers per day with a DataSketches HLL sketch (`hll_sketch_agg`),
  which keeps exact hash coupons while a set is small and switches to
  registers as it grows, so small days are not hit by register collisions;
* daily order-value quantiles with Greenwald-Khanna summaries
  (`percentile_approx`), merged map-side like any partial aggregate;
* top products by units: the exact per-product sum is already a small,
  map-side-combined aggregate (products are a bounded catalogue), so the
  estimate is the exact count and trivially meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import day
from .versions import completed

# Sketch size: 2^14 registers, relative standard error about 0.8%, so a 5%
# bound on every row is more than six standard errors away.
HLL_LG_K = 14
# Rank accuracy of the quantile summary: error at most n / accuracy ranks.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_customers(current: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct buyers and exact order count per day."""
    o = completed(current).where(F.col("customer_id").isNotNull())
    g = o.groupBy(day("order_date").alias("date")).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("_sketch"), F.count("*").alias("exact_orders"))
    return g.select("date", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_customers"),
                    "exact_orders")


def approx_order_value_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Daily median, 90th and 99th percentile of gross order amount."""
    o = completed(current)
    g = o.groupBy(day("order_date").alias("date")).agg(
        F.count("*").alias("orders"),
        F.percentile_approx("total_amount", list(QUANTILES), accuracy).alias("_q"))
    return g.select("date", "orders", *[F.col("_q")[i].cast("decimal(10,2)").alias(name)
                                        for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_products(current: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most units sold, ranked by units then product_id."""
    sold = items.join(completed(current).select("order_id"), "order_id", "left_semi")
    units = sold.groupBy("product_id").agg(F.sum("quantity").cast("double").alias("est_units"))
    top = units.orderBy(F.col("est_units").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("est_units").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "est_units")
