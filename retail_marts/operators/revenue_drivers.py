"""What changed product revenue from one month to the next: volume, price, and products that came or went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import TOTAL, money_total
from .versions import CURRENT_ORDERS_CTE, with_ctes


def revenue_change_drivers(monthly: DataFrame) -> DataFrame:
    """One row per month with sales whose preceding month has sales, from units and revenue per product and month.

    Products with units in both months are continuing: the change in their
    units at the old average price is the volume effect, the rest of their
    change is the price effect. Revenue of all other products counts as new or
    lost. The four parts add up to the change in revenue.

    Each product month is counted once for its own month and once as the past
    of the next, so one grouping brings both together without a join.
    """
    none, no_money = F.lit(0).cast("bigint"), F.lit(0).cast(TOTAL)
    now = monthly.select("product_id", "month", "units", "revenue", none.alias("units0"), no_money.alias("revenue0"),
                         F.lit(True).alias("is_now"))
    past = monthly.select("product_id", F.add_months("month", 1).alias("month"), none.alias("units"),
                          no_money.alias("revenue"), F.col("units").alias("units0"), F.col("revenue").alias("revenue0"),
                          F.lit(False).alias("is_now"))
    pairs = now.unionByName(past).groupBy("product_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("units", "revenue", "units0", "revenue0")],
        F.bool_or("is_now").alias("has_now"), F.bool_or(~F.col("is_now")).alias("has_past"))
    continuing = (F.col("units") > 0) & (F.col("units0") > 0)
    at_old_price = F.col("units") * (F.col("revenue0").cast("double") / F.col("units0"))

    def effect(value):
        return F.coalesce(F.sum(F.when(continuing, value)), F.lit(0.0))

    def others(value):
        return F.coalesce(money_total(F.when(~continuing, F.col(value))), no_money)

    months = pairs.groupBy("month").agg(
        money_total("revenue").alias("revenue"), money_total("revenue0").alias("previous_revenue"),
        effect(at_old_price - F.col("revenue0").cast("double")).alias("volume_effect"),
        effect(F.col("revenue").cast("double") - at_old_price).alias("price_effect"),
        others("revenue").alias("new_revenue"), others("revenue0").alias("lost_revenue"),
        F.bool_or("has_now").alias("has_now"), F.bool_or("has_past").alias("has_past"))
    return months.where("has_now and has_past").drop("has_now", "has_past")


REVENUE_CHANGE_DRIVERS_SQL = with_ctes(CURRENT_ORDERS_CTE, body=""",
sold AS (
  SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(quantity) AS u, sum(total_price) AS r
  FROM raw_order_items JOIN completed_orders USING (order_id) GROUP BY ALL),
past AS (SELECT product_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, u AS u0, r AS r0 FROM sold),
pairs AS (
  SELECT product_id, month, coalesce(u, 0) AS u, coalesce(r, 0) AS r, coalesce(u0, 0) AS u0, coalesce(r0, 0) AS r0,
         coalesce(u > 0 AND u0 > 0, false) AS stays
  FROM sold FULL JOIN past USING (product_id, month))
SELECT month, CAST(sum(r) AS DECIMAL(18,2)) AS revenue, CAST(sum(r0) AS DECIMAL(18,2)) AS previous_revenue,
       coalesce(sum((u - u0) * CAST(r0 AS DOUBLE) / u0) FILTER (stays), 0) AS volume_effect,
       coalesce(sum(r - u * CAST(r0 AS DOUBLE) / u0) FILTER (stays), 0) AS price_effect,
       CAST(coalesce(sum(r) FILTER (NOT stays), 0) AS DECIMAL(18,2)) AS new_revenue,
       CAST(coalesce(sum(r0) FILTER (NOT stays), 0) AS DECIMAL(18,2)) AS lost_revenue
FROM pairs WHERE month IN (SELECT month FROM sold) AND month IN (SELECT month FROM past) GROUP BY month
""".lstrip())
