"""Market baskets: products bought together and frequent product sets.

A basket is the set of distinct products on a completed current order with
at least one line.

* `product_pairs` counts co-occurring pairs. Baskets are joined with
  themselves on order_id, by which they are already partitioned, and the pair
  counts are partially aggregated before the shuffle, which absorbs the hot
  product's many pairs. No basket row is ever shuffled by product.
* `frequent_itemsets` uses Spark ML's parallel FP-growth, which mines sets of
  any size without materialising candidate combinations.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .versions import CURRENT_ORDERS_CTE, completed, with_ctes

MIN_PAIR_ORDERS = 5
MIN_SUPPORT = 0.002


def baskets(current: DataFrame, items: DataFrame) -> DataFrame:
    """(order_id, product_id) distinct pairs for completed current orders."""
    lines = items.select("order_id", "product_id")
    return lines.join(completed(current).select("order_id"), "order_id", "left_semi").distinct()


def product_pairs(current: DataFrame, items: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Pairs of distinct products in at least `min_orders` orders, with support and confidence."""
    b = baskets(current, items)
    n_orders = b.agg(F.count_distinct("order_id").alias("_n"))
    counts = b.groupBy("product_id").agg(F.count("*").alias("_c"))
    left = b.select("order_id", F.col("product_id").alias("product_a"))
    right = b.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (left.join(right, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
             .where(F.col("orders") >= min_orders))
    ca = counts.select(F.col("product_id").alias("product_a"), F.col("_c").alias("_ca"))
    cb = counts.select(F.col("product_id").alias("product_b"), F.col("_c").alias("_cb"))
    j = pairs.join(ca, "product_a").join(cb, "product_b").crossJoin(F.broadcast(n_orders))
    return j.select("product_a", "product_b", "orders",
                    (F.col("orders") / F.col("_n")).cast("double").alias("support"),
                    (F.col("orders") / F.col("_ca")).cast("double").alias("confidence_ab"),
                    (F.col("orders") / F.col("_cb")).cast("double").alias("confidence_ba"))


def min_basket_count(min_support: float, n: int) -> int:
    """Smallest whole count that is at least min_support x n, computed exactly."""
    return max(1, math.ceil(Fraction(str(min_support)) * n))


def frequent_itemsets(current: DataFrame, items: DataFrame, min_support: float = MIN_SUPPORT,
                      partitions: int | None = None) -> DataFrame:
    """Product sets contained in at least min_support x N baskets (every subset included)."""
    b = baskets(current, items)
    sets = stored(b.groupBy("order_id").agg(F.collect_set("product_id").alias("items")))
    n = sets.count()
    if n == 0:
        return sets.select(F.col("items"), F.lit(0).cast("bigint").alias("freq"),
                           F.lit(0).alias("size")).limit(0)
    need = min_basket_count(min_support, n)
    # FP-growth keeps sets with freq >= ceil(minSupport * N); aim half a basket
    # below the exact count so floating point cannot move the boundary
    fp = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(sets)
    found = model.freqItemsets
    return found.where(F.col("freq") >= need).select(
        F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"),
        F.size("items").cast("int").alias("size"))


# Reference SQL (DuckDB) for product pairs.
PRODUCT_PAIRS_SQL = with_ctes(CURRENT_ORDERS_CTE, """
_b AS (SELECT DISTINCT i.order_id, i.product_id FROM raw_order_items i
       JOIN completed_orders o ON i.order_id = o.order_id)""", """
_n AS (SELECT count(DISTINCT order_id) AS n FROM _b)""", """
_c AS (SELECT product_id, count(*) AS c FROM _b GROUP BY 1)""", body="""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*) / any_value(_n.n) AS support,
       count(*) / any_value(ca.c) AS confidence_ab, count(*) / any_value(cb.c) AS confidence_ba
FROM _b a JOIN _b b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN _c ca ON ca.product_id = a.product_id JOIN _c cb ON cb.product_id = b.product_id CROSS JOIN _n
GROUP BY 1, 2 HAVING count(*) >= 5""")
