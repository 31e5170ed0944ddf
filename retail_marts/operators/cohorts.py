"""Monthly cohort retention.

A customer's cohort is the month of their first completed order. Orders are
first reduced to one row per (customer, month), so the window that finds
each customer's first month sees at most one row per calendar month, however
many orders a customer (the reseller, say) places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_index
from ..functions.money import MONEY, TOTAL, money_total, percent_half_even, truncated_mean
from .customers import buyer_orders
from .versions import CURRENT_ORDERS_CTE, with_ctes

MAX_MONTHS = 12


def customer_months(current: DataFrame) -> DataFrame:
    """(customer_id, month, orders, revenue) over completed current orders with a customer."""
    return buyer_orders(current).groupBy("customer_id", F.trunc(F.to_date("order_date"), "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("net_amount").alias("revenue"))


def cohort_activity(current: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """Each customer-month tagged with cohort_month and month_number (0..max_months)."""
    cm = customer_months(current)
    tagged = cm.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    tagged = tagged.withColumn("month_number", (month_index("month") - month_index("cohort_month")).cast("int"))
    return tagged.where(F.col("month_number") <= max_months)


def _cohort_counts(activity: DataFrame, keys: list[str]) -> DataFrame:
    g = activity.groupBy(*keys, "cohort_month", "month_number").agg(
        F.count("*").alias("customers_count"), money_total("revenue").alias("revenue"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("customers_count"))).over(
        Window.partitionBy(*keys, "cohort_month"))
    return g.withColumn("_size", size)


def cohort_retention(current: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """Active customers and retention percentage per (cohort_month, month_number)."""
    g = _cohort_counts(cohort_activity(current, max_months), [])
    return g.select("cohort_month", "month_number", "customers_count",
                    percent_half_even("customers_count", "_size").alias("retention_rate"),
                    F.lit(0).cast(MONEY).alias("avg_revenue_per_user"))


def cohort_revenue(current: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """Net revenue per active customer for each cohort and month offset."""
    g = _cohort_counts(cohort_activity(current, max_months), [])
    return g.select("cohort_month", "month_number", "customers_count", F.col("revenue").cast(TOTAL).alias("revenue"),
                    truncated_mean("revenue", "customers_count").alias("avg_revenue_per_user"))


def first_order_channel(current: DataFrame) -> DataFrame:
    """traffic_source of each customer's first completed order (earliest date, then smallest id)."""
    from .versions import completed
    orders = completed(current).where(F.col("customer_id").isNotNull())
    first = orders.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "order_id", "traffic_source")).alias("f"))
    return first.select("customer_id", F.col("f.traffic_source").alias("channel"))


def cohort_retention_by_channel(current: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """Cohort retention split by the traffic source of each customer's first order."""
    act = cohort_activity(current, max_months).join(first_order_channel(current), "customer_id", "inner")
    g = _cohort_counts(act, ["channel"])
    return g.select("channel", "cohort_month", "month_number", "customers_count",
                    percent_half_even("customers_count", "_size").alias("retention_rate"))


def first_order_category(current: DataFrame, items: DataFrame) -> DataFrame:
    """The line category with the highest spend on each customer's first completed order; null without lines.

    The first order has the earliest date, then the smallest id. Categories
    with equal spend go to the smallest name.
    """
    first = buyer_orders(current).groupBy("customer_id").agg(
        F.min(F.struct("order_date", "order_id")).alias("f")).select("customer_id", F.col("f.order_id").alias("order_id"))
    spend = items.select("order_id", "category", "total_price").join(first, "order_id").groupBy(
        "customer_id", "category").agg(F.sum("total_price").alias("spend"))
    best = spend.groupBy("customer_id").agg(F.min(F.struct((-F.col("spend")).alias("neg"), "category")).alias("b"))
    return first.select("customer_id").join(
        best.select("customer_id", F.col("b.category").alias("category")), "customer_id", "left")


def category_cohort_retention(current: DataFrame, items: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """Cohort retention split by the category of each customer's first order."""
    act = cohort_activity(current, max_months).join(first_order_category(current, items), "customer_id")
    g = _cohort_counts(act, ["category"])
    return g.select("category", "cohort_month", "month_number", "customers_count",
                    percent_half_even("customers_count", "_size").alias("retention_rate"))


def retention_matrix(retention: DataFrame, max_months: int = MAX_MONTHS) -> DataFrame:
    """One row per cohort, one retention column per month offset m0..m12."""
    p = retention.groupBy("cohort_month").pivot("month_number", list(range(max_months + 1))).agg(
        F.first("retention_rate"))
    sizes = retention.where(F.col("month_number") == 0).select(
        "cohort_month", F.col("customers_count").alias("cohort_size"))
    out = p.join(sizes, "cohort_month", "left")
    return out.select("cohort_month", "cohort_size",
                      *[F.col(str(i)).cast("double").alias(f"m{i}") for i in range(max_months + 1)])


# Reference SQL (DuckDB).
COHORT_CTE = """
_act AS (
  SELECT customer_id, date_trunc('month', order_date)::DATE AS month, net_amount, order_id, order_date, traffic_source,
         min(date_trunc('month', order_date)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
  FROM completed_orders WHERE customer_id IS NOT NULL),
_cc AS (
  SELECT cohort_month, CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER)
           AS month_number,
         count(DISTINCT customer_id) AS customers_count, CAST(sum(net_amount) AS DECIMAL(18,2)) AS revenue
  FROM _act GROUP BY 1, 2),
_ret AS (
  SELECT c.*, z.customers_count AS size,
         CAST(c.customers_count AS HUGEINT) * 10000 // z.customers_count AS q,
         CAST(c.customers_count AS HUGEINT) * 10000 % z.customers_count AS r
  FROM _cc c JOIN _cc z ON c.cohort_month = z.cohort_month AND z.month_number = 0
  WHERE c.month_number <= 12),
cohort_retention AS (
  SELECT cohort_month, month_number, customers_count,
         CAST(q + CASE WHEN 2 * r > size THEN 1 WHEN 2 * r = size AND q % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100
           AS retention_rate,
         CAST(0 AS DECIMAL(10,2)) AS avg_revenue_per_user, revenue
  FROM _ret)
"""

COHORT_RETENTION_SQL = with_ctes(CURRENT_ORDERS_CTE, COHORT_CTE,
                                 body="SELECT * EXCLUDE (revenue) FROM cohort_retention")

COHORT_REVENUE_SQL = with_ctes(CURRENT_ORDERS_CTE, COHORT_CTE, body="""
SELECT cohort_month, month_number, customers_count, revenue,
       CAST(CAST(revenue * 100 AS HUGEINT) // customers_count / 100 AS DECIMAL(10,2)) AS avg_revenue_per_user
FROM cohort_retention""")

RETENTION_MATRIX_SQL = with_ctes(CURRENT_ORDERS_CTE, COHORT_CTE, body="""
SELECT cohort_month, max(customers_count) FILTER (WHERE month_number = 0) AS cohort_size,
""" + ",\n".join(f"       max(retention_rate) FILTER (WHERE month_number = {i}) AS m{i}" for i in range(13)) + """
FROM cohort_retention GROUP BY cohort_month""")


def _split_retention_sql(column: str, *ctes: str) -> str:
    """Cohort retention split by `column` of the table _split, which has one row per customer."""
    return with_ctes(CURRENT_ORDERS_CTE, COHORT_CTE, *ctes, f"""
_bc AS (
  SELECT h.{column}, a.cohort_month,
         CAST((year(a.month) * 12 + month(a.month)) - (year(a.cohort_month) * 12 + month(a.cohort_month)) AS INTEGER)
           AS month_number, count(DISTINCT a.customer_id) AS customers_count
  FROM _act a LEFT JOIN _split h USING (customer_id) GROUP BY 1, 2, 3)""", f"""
_br AS (
  SELECT c.*, z.customers_count AS size,
         CAST(c.customers_count AS HUGEINT) * 10000 // z.customers_count AS q,
         CAST(c.customers_count AS HUGEINT) * 10000 % z.customers_count AS r
  FROM _bc c JOIN _bc z ON c.cohort_month = z.cohort_month AND z.month_number = 0
    AND c.{column} IS NOT DISTINCT FROM z.{column}
  WHERE c.month_number <= 12)""", body=f"""
SELECT {column}, cohort_month, month_number, customers_count,
       CAST(q + CASE WHEN 2 * r > size THEN 1 WHEN 2 * r = size AND q % 2 = 1 THEN 1 ELSE 0 END AS DOUBLE) / 100
         AS retention_rate
FROM _br""")


COHORT_RETENTION_BY_CHANNEL_SQL = _split_retention_sql("channel", """
_split AS (SELECT customer_id, arg_min_null(traffic_source, (order_date, order_id)) AS channel
           FROM completed_orders WHERE customer_id IS NOT NULL GROUP BY 1)""")

CATEGORY_COHORT_RETENTION_SQL = _split_retention_sql("category", """
_first AS (SELECT customer_id, arg_min(order_id, (order_date, order_id)) AS order_id
           FROM completed_orders WHERE customer_id IS NOT NULL GROUP BY 1)""", """
_spend AS (SELECT f.customer_id, i.category, sum(i.total_price) AS spend
           FROM _first f JOIN raw_order_items i ON f.order_id = i.order_id GROUP BY 1, 2)""", """
_split AS (SELECT customer_id, category FROM _spend
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, category COLLATE "C" NULLS FIRST) = 1)""")
