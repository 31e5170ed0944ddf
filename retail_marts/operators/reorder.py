"""Reorder points: the stock that lasts through the delivery time in most past periods of that length."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import day
from ..session import stored
from .versions import CURRENT_ORDERS_CTE, CURRENT_PRODUCTS_CTE, completed, with_ctes


def reorder_points(current: DataFrame, items: DataFrame, products: DataFrame,
                   lead_days: int = 14, service_level: float = 0.95) -> DataFrame:
    """Windows, mean units per window and reorder point of each active product.

    A product's windows are all runs of `lead_days` dates between its first
    sale and the last completed order. Its reorder point is the smallest whole
    number that a `service_level` share of them does not exceed.

    Windows are never listed one by one: a day's sales raise the units of the
    windows that start in the `lead_days` days up to it, so each day with
    sales gives one rise and one fall, and between these the units stay the same.
    """
    if lead_days < 1 or not 0 < service_level <= 1:
        raise ValueError("lead_days must be at least 1, and service_level above 0 and at most 1")
    share = Fraction(str(service_level))
    orders = stored(completed(current).select("order_id", day("order_date").alias("day")))
    end = F.date_sub("last", lead_days - 2)  # the first date on which no window starts any more
    own = Window.partitionBy("product_id")
    daily = (items.select("order_id", "product_id", "quantity").join(orders, "order_id")
             .groupBy("product_id", "day").agg(F.sum("quantity").alias("units"))
             .withColumn("first", F.min("day").over(own))
             .crossJoin(F.broadcast(orders.agg(F.max("day").alias("last"))))
             .withColumn("end", end).where("first < end"))
    rise = F.struct(F.greatest("first", F.date_sub("day", lead_days - 1)).alias("start"), F.col("units").alias("change"))
    fall = F.struct(F.date_add("day", 1).alias("start"), (-F.col("units")).alias("change"))
    changes = (daily.select("product_id", "end", F.explode(F.array(rise, fall)).alias("at"))
               .where("at.start < end")
               .groupBy("product_id", "end", F.col("at.start").alias("start")).agg(F.sum("at.change").alias("change")))
    in_time = own.orderBy("start")
    runs = changes.select(
        "product_id",
        F.sum("change").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("units"),
        F.datediff(F.coalesce(F.lead("start").over(in_time), "end"), "start").cast("bigint").alias("starts"))
    levels = runs.groupBy("product_id", "units").agg(F.sum("starts").alias("starts"))
    up_to = F.sum("starts").over(own.orderBy("units").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = levels.select("product_id", "units", "starts", up_to.alias("up_to"), F.sum("starts").over(own).alias("all"))
    enough = F.col("up_to") * share.denominator >= F.col("all") * share.numerator
    points = found.groupBy("product_id").agg(
        F.sum("starts").alias("windows"),
        (F.sum(F.col("units") * F.col("starts")) / F.sum("starts")).alias("mean_units"),
        F.min(F.when(enough, F.col("units"))).alias("reorder_point"))
    return products.where("is_active").select("product_id").join(points, "product_id", "left").select(
        "product_id", F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"),
        F.col("mean_units").cast("double").alias("mean_units"), F.col("reorder_point").cast("bigint").alias("reorder_point"))


# Lists every window of 14 days; 19 of 20 windows must not exceed the reorder point.
REORDER_POINTS_SQL = with_ctes(CURRENT_ORDERS_CTE, CURRENT_PRODUCTS_CTE, body=""",
sold AS (
  SELECT product_id, CAST(order_date AS DATE) AS day, sum(quantity) AS units
  FROM raw_order_items JOIN completed_orders USING (order_id) GROUP BY ALL),
spans AS (
  SELECT product_id, min(day) AS first, (SELECT max(CAST(order_date AS DATE)) FROM completed_orders) AS last
  FROM sold GROUP BY product_id),
starts AS (
  SELECT product_id, first + CAST(unnest(range(0, greatest(0, last - first - 12))) AS INTEGER) AS start FROM spans),
counted AS (
  SELECT s.product_id, s.start, coalesce(sum(d.units), 0) AS units
  FROM starts s LEFT JOIN sold d ON d.product_id = s.product_id AND d.day BETWEEN s.start AND s.start + 13
  GROUP BY ALL),
ranked AS (
  SELECT product_id, units, count(*) OVER (PARTITION BY product_id ORDER BY units) AS up_to,
         count(*) OVER (PARTITION BY product_id) AS windows
  FROM counted)
SELECT p.product_id, count(r.units) AS windows, avg(r.units) AS mean_units,
       CAST(min(r.units) FILTER (r.up_to * 20 >= r.windows * 19) AS BIGINT) AS reorder_point
FROM current_products p LEFT JOIN ranked r USING (product_id)
WHERE p.is_active GROUP BY p.product_id
""".lstrip())
