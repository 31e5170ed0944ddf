"""Daily sales and the reports built on the daily series.

`daily_sales` is the staging mart every sales report and the revenue forecast
read. Lines are summed per order before the join so order amounts never fan
out, and the distinct buyer count is a second aggregation over
(day, customer) instead of a COUNT DISTINCT expansion.

The daily series has one row per calendar day, so reports over it work on a
table whose size is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day, month_start, weekday
from ..functions.money import TOTAL, money_total, net_amount, safe_ratio, truncated_mean
from .versions import CURRENT_ORDERS_CTE, completed, with_ctes


def order_units(items: DataFrame) -> DataFrame:
    """Units per order_id over all its line rows (partial aggregate before shuffle)."""
    return items.groupBy("order_id").agg(F.sum("quantity").alias("units"))


def sold_orders(current: DataFrame, items: DataFrame) -> DataFrame:
    """Completed current orders that have at least one line, with net amount and units."""
    orders = completed(current).select(
        "order_id", "customer_id", "order_date", net_amount().alias("net_amount"))
    return orders.join(order_units(items), "order_id", "inner")


def daily_sales(current: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, net revenue, buyers, average order value and units per calendar day.

    `current` is the current version of each order (see `current_orders`).
    Orders without lines are left out of every measure; days without sales
    are absent.
    """
    per_buyer = (sold_orders(current, items)
                 .groupBy(day("order_date").alias("date"), "customer_id")
                 .agg(F.count("*").alias("n"), F.sum("net_amount").alias("rev"),
                      F.sum("units").alias("units")))
    daily = per_buyer.groupBy("date").agg(
        F.sum("n").alias("total_orders"),
        money_total("rev").alias("total_revenue"),
        F.count("customer_id").alias("total_customers"),
        F.sum("units").cast("bigint").alias("total_items_sold"))
    return daily.select(
        "date", F.col("total_orders").cast("bigint").alias("total_orders"), "total_revenue",
        "total_customers",
        truncated_mean("total_revenue", "total_orders").alias("avg_order_value"),
        "total_items_sold")


def last_n_days(daily: DataFrame, n: int = 30) -> DataFrame:
    """The n latest dates present in the daily series (all if fewer)."""
    return daily.orderBy(F.col("date").desc()).limit(n).select("date", "total_orders", "total_revenue")


def category_daily_sales(current: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, units and gross line revenue per (day, line category)."""
    orders = completed(current).select("order_id", day("order_date").alias("date"))
    lines = items.select("order_id", "category", "quantity", "total_price")
    joined = lines.join(orders, "order_id").groupBy("order_id", "category").agg(
        F.min("date").alias("date"), F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    return joined.groupBy("date", "category").agg(
        F.count("*").alias("orders"),
        F.sum("units").cast("bigint").alias("units"),
        money_total("revenue").alias("revenue"))


def executive_summary(daily: DataFrame) -> DataFrame:
    """Monthly revenue, orders, units, average order value and active days."""
    m = daily.groupBy(month_start("date").alias("month")).agg(
        money_total("total_revenue").alias("revenue"),
        F.sum("total_orders").cast("bigint").alias("orders"),
        F.sum("total_items_sold").cast("bigint").alias("units"),
        F.count("*").alias("active_days"))
    return m.select("month", "revenue", "orders", "units",
                    truncated_mean("revenue", "orders").alias("avg_order_value"), "active_days")


def monthly_revenue_growth(daily: DataFrame) -> DataFrame:
    """Net revenue per month against the preceding calendar month."""
    m = daily.groupBy(month_start("date").alias("month")).agg(money_total("total_revenue").alias("revenue"))
    prev = m.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev_revenue"))
    out = m.join(prev, "month", "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return out.select("month", "revenue", "prev_revenue", growth.alias("growth"))


def rolling_7day_revenue(daily: DataFrame) -> DataFrame:
    """Sum of the last seven calendar days' revenue for each sales day.

    Each day contributes to itself and the six following dates; summing by
    target date is an ordinary parallel aggregate, not a single-partition
    window over the whole series.
    """
    spread = daily.select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", 6))).alias("target"),
        "total_revenue")
    rolled = spread.groupBy("target").agg(money_total("total_revenue").alias("rolling_7d"),
                                          F.count("*").cast("int").alias("days_with_sales"))
    return (daily.select("date", F.col("total_revenue").alias("revenue"))
            .join(rolled.withColumnRenamed("target", "date"), "date", "inner")
            .select("date", "revenue", "rolling_7d", "days_with_sales"))


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Sales days, orders and average daily revenue per weekday (0 = Monday)."""
    w = daily.groupBy(weekday("date").alias("weekday")).agg(
        F.count("*").alias("days"),
        F.sum("total_orders").cast("bigint").alias("orders"),
        money_total("total_revenue").alias("revenue"))
    return w.select("weekday", "days", "orders", "revenue",
                    truncated_mean("revenue", "days", TOTAL).alias("avg_daily_revenue"))


# Reference SQL (DuckDB) for the daily sales series.
DAILY_SALES_CTE = """
_order_units AS (SELECT order_id, sum(quantity) AS units FROM raw_order_items GROUP BY order_id),
daily_sales AS (
  SELECT CAST(o.order_date AS DATE) AS date,
         count(*) AS total_orders,
         CAST(sum(o.net_amount) AS DECIMAL(18,2)) AS total_revenue,
         count(DISTINCT o.customer_id) AS total_customers,
         CAST(trunc(CAST(sum(o.net_amount) * 100 AS HUGEINT) // count(*)) / 100 AS DECIMAL(10,2)) AS avg_order_value,
         CAST(sum(u.units) AS BIGINT) AS total_items_sold
  FROM completed_orders o JOIN _order_units u ON o.order_id = u.order_id
  GROUP BY 1)
"""

DAILY_SALES_SQL = with_ctes(CURRENT_ORDERS_CTE, DAILY_SALES_CTE, body="SELECT * FROM daily_sales")

LAST_N_DAYS_SQL = with_ctes(CURRENT_ORDERS_CTE, DAILY_SALES_CTE, body="""
SELECT date, total_orders, total_revenue FROM daily_sales ORDER BY date DESC LIMIT 30""")

CATEGORY_DAILY_SALES_SQL = with_ctes(CURRENT_ORDERS_CTE, body="""
SELECT CAST(o.order_date AS DATE) AS date, i.category,
       count(DISTINCT i.order_id) AS orders, CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.total_price) AS DECIMAL(18,2)) AS revenue
FROM completed_orders o JOIN raw_order_items i ON o.order_id = i.order_id
GROUP BY 1, 2""")

EXECUTIVE_SUMMARY_SQL = with_ctes(CURRENT_ORDERS_CTE, DAILY_SALES_CTE, body="""
SELECT date_trunc('month', date)::DATE AS month,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(total_orders) AS BIGINT) AS orders,
       CAST(sum(total_items_sold) AS BIGINT) AS units,
       CAST(CAST(sum(total_revenue) * 100 AS HUGEINT) // sum(total_orders) / 100 AS DECIMAL(10,2)) AS avg_order_value,
       count(*) AS active_days
FROM daily_sales GROUP BY 1""")

MONTHLY_REVENUE_GROWTH_SQL = with_ctes(CURRENT_ORDERS_CTE, DAILY_SALES_CTE, """
_months AS (SELECT date_trunc('month', date)::DATE AS month, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue
            FROM daily_sales GROUP BY 1)""", body="""
SELECT a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM _months a LEFT JOIN _months b ON b.month = (a.month - INTERVAL 1 MONTH)::DATE""")

ROLLING_7DAY_REVENUE_SQL = with_ctes(CURRENT_ORDERS_CTE, DAILY_SALES_CTE, body="""
SELECT a.date, a.total_revenue AS revenue,
       CAST(sum(b.total_revenue) AS DECIMAL(18,2)) AS rolling_7d,
       CAST(count(*) AS INTEGER) AS days_with_sales
FROM daily_sales a JOIN daily_sales b ON b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.date, a.total_revenue""")

WEEKDAY_PROFILE_SQL = with_ctes(CURRENT_ORDERS_CTE, DAILY_SALES_CTE, body="""
SELECT CAST(isodow(date) - 1 AS INTEGER) AS weekday, count(*) AS days,
       CAST(sum(total_orders) AS BIGINT) AS orders,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(CAST(sum(total_revenue) * 100 AS HUGEINT) // count(*) / 100 AS DECIMAL(18,2)) AS avg_daily_revenue
FROM daily_sales GROUP BY 1""")
