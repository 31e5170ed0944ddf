"""Customer marts: RFM metrics, segments, scores and the customer 360.

Everything starts from per-customer or per-(customer, day/month) aggregates.
Those collapse the hot reseller account, which places a large share of all
orders, to a handful of rows before any window or join touches the customer
key, so no task ever holds one customer's raw orders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, day, month_start
from ..functions.money import TOTAL, money_total, net_amount, safe_ratio, truncated_mean
from ..functions.rules import (FREQUENCY_BOUNDS, MONETARY_BOUNDS, RECENCY_BOUNDS, RFM_DEFAULT_SEGMENT,
                               RFM_SEGMENT_RULES, rfm_score, rfm_segment)
from .versions import CURRENT_CUSTOMERS_CTE, CURRENT_ORDERS_CTE, completed, with_ctes

DEFAULT_AS_OF = dt.date(2026, 1, 2)


def buyer_orders(current: DataFrame) -> DataFrame:
    """Completed current orders with a customer, as (order_id, customer_id, order_date, net_amount)."""
    return (completed(current).where(F.col("customer_id").isNotNull())
            .select("order_id", "customer_id", "order_date", net_amount().alias("net_amount")))


def customer_spend(current: DataFrame) -> DataFrame:
    """Orders and net spend per customer over completed current orders."""
    return buyer_orders(current).groupBy("customer_id").agg(
        F.count("*").alias("orders"), money_total("net_amount").alias("spend"))


def customer_metrics(current: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First and last order date, recency, frequency, spend and average per customer.

    Orders dated after `as_of` are ignored so recency is never negative.
    """
    as_of = as_date(as_of)
    orders = buyer_orders(current).where(day("order_date") <= F.lit(as_of))
    m = orders.groupBy("customer_id").agg(
        F.min(day("order_date")).alias("first_order_date"),
        F.max(day("order_date")).alias("last_order_date"),
        F.count("*").alias("total_orders"),
        money_total("net_amount").alias("total_spent"))
    return m.select(
        "customer_id", "first_order_date", "last_order_date",
        F.datediff(F.lit(as_of), "last_order_date").cast("bigint").alias("days_since_last_order"),
        "total_orders", "total_spent",
        truncated_mean("total_spent", "total_orders").alias("avg_order_value"))


def rfm_segments(metrics: DataFrame, rules: Sequence[tuple] = RFM_SEGMENT_RULES,
                 default: str = RFM_DEFAULT_SEGMENT) -> DataFrame:
    """Adds customer_segment from fixed recency/frequency rules (first match wins)."""
    return metrics.withColumn("customer_segment", rfm_segment(
        F.col("days_since_last_order"), F.col("total_orders"), rules, default))


def rfm_scores(metrics: DataFrame, recency_bounds=RECENCY_BOUNDS, frequency_bounds=FREQUENCY_BOUNDS,
               monetary_bounds=MONETARY_BOUNDS) -> DataFrame:
    """Adds rfm_score, three digits 1-5 for recency, frequency and spend."""
    return metrics.withColumn("rfm_score", rfm_score(
        F.col("days_since_last_order"), F.col("total_orders"), F.col("total_spent"),
        recency_bounds, frequency_bounds, monetary_bounds))


def customer_360(current: DataFrame, as_of=DEFAULT_AS_OF, favorite: DataFrame | None = None,
                 churn: DataFrame | None = None) -> DataFrame:
    """The customer 360 mart rows (without the run stamp).

    `favorite` (customer_id, favorite_category) and `churn`
    (customer_id, churn_probability) optionally fill the two columns the
    mart otherwise carries as '' and 0.0.
    """
    m = rfm_scores(rfm_segments(customer_metrics(current, as_of)))
    fav_col = F.lit("")
    churn_col = F.lit(0.0)
    if favorite is not None:
        m = m.join(favorite.select("customer_id", F.col("favorite_category").alias("_fav")), "customer_id", "left")
        fav_col = F.coalesce(F.col("_fav"), F.lit(""))
    if churn is not None:
        m = m.join(churn.select("customer_id", F.col("churn_probability").alias("_churn")), "customer_id", "left")
        churn_col = F.coalesce(F.col("_churn"), F.lit(0.0))
    return m.select(
        "customer_id", "first_order_date", "last_order_date", "days_since_last_order", "total_orders",
        "total_spent", "avg_order_value", fav_col.alias("favorite_category"), "customer_segment",
        "rfm_score", churn_col.cast("double").alias("churn_probability"))


def snapshot_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Customers in only one of two snapshots, or whose segment, orders or spend differ between them."""
    def facts(snapshot: DataFrame, name: str) -> DataFrame:
        return snapshot.select("customer_id", F.col("customer_segment").alias(f"{name}_segment"),
                               F.col("total_orders").alias(f"{name}_orders"), F.col("total_spent").alias(f"{name}_spent"))

    def change(measure: str) -> F.Column:
        return F.coalesce(f"later_{measure}", F.lit(0)) - F.coalesce(f"earlier_{measure}", F.lit(0))

    both = facts(earlier, "earlier").join(facts(later, "later"), "customer_id", "full").select(
        "customer_id", "earlier_segment", "later_segment", change("orders").cast("bigint").alias("orders_change"),
        change("spent").cast("decimal(18,2)").alias("spent_change"))
    return both.where(~F.col("earlier_segment").eqNullSafe(F.col("later_segment")) | (F.col("orders_change") != 0)
                      | (F.col("spent_change") != 0))


def favorite_category(current: DataFrame, items: DataFrame) -> DataFrame:
    """Category with the highest gross line spend per customer; ties go to the smallest name."""
    orders = completed(current).where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    spend = (items.join(orders, "order_id")
             .groupBy("customer_id", "category").agg(money_total("total_price").alias("spend")))
    best = spend.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("spend")).alias("neg"), F.col("category").alias("cat"))).alias("b"))
    return best.select("customer_id", F.col("b.cat").alias("favorite_category"),
                       (-F.col("b.neg")).cast(TOTAL).alias("category_spend"))


def top_customers(current: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest net spend; ties by customer_id."""
    spend = customer_spend(current).select("customer_id", F.col("spend").alias("total_spent"), "orders")
    top = spend.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "total_spent",
                      F.col("orders").cast("bigint").alias("orders"))


def segment_summary(c360: DataFrame) -> DataFrame:
    """Customers, spend and share of customers per RFM segment."""
    g = c360.groupBy("customer_segment").agg(F.count("*").alias("customers"),
                                             money_total("total_spent").alias("total_spent"))
    everyone = F.sum("customers").over(Window.partitionBy())
    return g.select("customer_segment", "customers", "total_spent",
                    truncated_mean("total_spent", "customers").alias("avg_spent"),
                    (F.col("customers") / everyone).cast("double").alias("customer_share"))


def month_end_segments(current: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each buyer's segment and spend so far at every month end up to `as_of`, from their first order on.

    Running totals work on one row per customer and month with orders; each
    such row then stands for the month ends until the next one.
    """
    last_end = (as_date(as_of) + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)
    months = buyer_orders(current).where(day("order_date") <= F.lit(last_end)).groupBy(
        "customer_id", month_start("order_date").alias("month")).agg(
        F.count("*").alias("n"), F.sum("net_amount").alias("net"), F.max(day("order_date")).alias("last"))
    so_far = Window.partitionBy("customer_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), F.lit(last_end.replace(day=1)))
    held = months.select("customer_id", "month", "last", F.sum("n").over(so_far).alias("total_orders"),
                         F.sum("net").over(so_far).cast(TOTAL).alias("total_spent"), until.alias("until"))
    ends = held.withColumn("start", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))).withColumn(
        "snapshot_date", F.last_day("start"))
    return rfm_segments(ends.withColumn("days_since_last_order", F.datediff("snapshot_date", "last").cast("bigint"))).select(
        "customer_id", "snapshot_date", "customer_segment", "total_spent")


def segment_migration(current: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers who moved from one segment to another between month ends; new buyers come from null."""
    before = F.lag("customer_segment").over(Window.partitionBy("customer_id").orderBy("snapshot_date"))
    moves = month_end_segments(current, as_of).withColumn("from_segment", before)
    return moves.groupBy("snapshot_date", "from_segment", F.col("customer_segment").alias("to_segment")).agg(
        F.count("*").alias("customers"), money_total("total_spent").alias("total_spent"))


def segment_by_country(c360: DataFrame, customers_current: DataFrame) -> DataFrame:
    """Buyers and spend per (home country, segment); no current record gives a null country."""
    homes = customers_current.select("customer_id", "country")
    j = c360.select("customer_id", "customer_segment", "total_spent").join(homes, "customer_id", "left")
    return j.groupBy("country", "customer_segment").agg(
        F.count("*").alias("customers"), money_total("total_spent").alias("total_spent"))


def premium_vs_standard(current: DataFrame, customers_current: DataFrame) -> DataFrame:
    """Buyers, orders, net revenue and average order value by premium flag."""
    spend = customer_spend(current)
    flags = customers_current.select("customer_id", "is_premium")
    g = spend.join(flags, "customer_id", "left").groupBy("is_premium").agg(
        F.count("*").alias("buyers"), F.sum("orders").cast("bigint").alias("orders"),
        money_total("spend").alias("revenue"))
    return g.select("is_premium", "buyers", "orders", "revenue",
                    truncated_mean("revenue", "orders").alias("avg_order_value"))


def stated_vs_computed_ltv(current: DataFrame, customers_current: DataFrame) -> DataFrame:
    """Stated lifetime value against net spend from the order history, per current customer."""
    spend = customer_spend(current).select("customer_id", "spend")
    j = customers_current.select("customer_id", "customer_lifetime_value").join(spend, "customer_id", "left")
    computed = F.coalesce(F.col("spend"), F.lit(0).cast(TOTAL)).cast(TOTAL)
    return j.select("customer_id", F.col("customer_lifetime_value").alias("stated_ltv"),
                    computed.alias("computed_spend"),
                    (F.col("customer_lifetime_value") - computed).cast(TOTAL).alias("difference"))


def _customer_days(current: DataFrame) -> DataFrame:
    """(customer_id, date, orders, revenue): bounded by calendar days per customer."""
    return buyer_orders(current).groupBy("customer_id", day("order_date").alias("date")).agg(
        F.count("*").alias("orders"), F.sum("net_amount").alias("revenue"))


def repeat_purchase_rate(current: DataFrame) -> DataFrame:
    """Per month: buyers, and those whose first order lies in an earlier month."""
    cm = buyer_orders(current).select("customer_id", F.trunc(day("order_date"), "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = cm.withColumn("first_month", first)
    g = tagged.groupBy("month").agg(F.count("*").alias("buyers"),
                                    F.count(F.when(F.col("first_month") < F.col("month"), 1)).alias("repeat_buyers"))
    return g.select("month", "buyers", "repeat_buyers",
                    (F.col("repeat_buyers") / F.col("buyers")).cast("double").alias("repeat_rate"))


def interpurchase_gaps(current: DataFrame) -> DataFrame:
    """Days between consecutive completed orders per customer with two or more orders.

    Orders are first counted per (customer, day), so the window that finds
    consecutive days sees at most one row per calendar day per customer.
    The gaps telescope: their sum is last day minus first day.
    """
    cd = _customer_days(current)
    w = Window.partitionBy("customer_id").orderBy("date")
    step = cd.withColumn("gap", F.datediff("date", F.lag("date").over(w)))
    g = step.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        F.min("date").alias("first"), F.max("date").alias("last"),
        F.max("gap").alias("max_gap"), F.count("*").alias("days"))
    g = g.where(F.col("orders") >= 2)
    return g.select(
        "customer_id", F.col("orders").cast("bigint").alias("orders"),
        (F.col("orders") - 1).cast("bigint").alias("gaps"),
        (F.datediff("last", "first") / (F.col("orders") - 1)).cast("double").alias("avg_gap_days"),
        F.coalesce(F.col("max_gap"), F.lit(0)).cast("int").alias("max_gap_days"))


def new_vs_returning_daily(current: DataFrame) -> DataFrame:
    """Each day's buyers and net revenue split into first-time and returning customers."""
    cd = _customer_days(current)
    tagged = cd.withColumn("is_new", F.col("date") == F.min("date").over(Window.partitionBy("customer_id")))
    g = tagged.groupBy("date").agg(
        F.count(F.when(F.col("is_new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("is_new"), 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("revenue"))), F.lit(0)).cast(TOTAL).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("revenue"))), F.lit(0)).cast(TOTAL).alias("returning_revenue"))
    return g


# Age bands as (label, lowest age, highest age); other ages are 'unknown'.
AGE_BANDS = (("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44),
             ("45-54", 45, 54), ("55-64", 55, 64), ("65-100", 65, 100))


def age_band_revenue(current: DataFrame, customers_current: DataFrame) -> DataFrame:
    """Buyers, orders and net revenue by customer age band."""
    spend = customer_spend(current)
    ages = customers_current.select("customer_id", "age")
    j = spend.join(ages, "customer_id", "left")
    band = None
    for label, lo, hi in AGE_BANDS:
        cond = (F.col("age") >= lo) & (F.col("age") <= hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    j = j.withColumn("age_band", band.otherwise("unknown"))
    return j.groupBy("age_band").agg(F.count("*").alias("buyers"), F.sum("orders").cast("bigint").alias("orders"),
                                     money_total("spend").alias("revenue"))


def channel_performance(current: DataFrame) -> DataFrame:
    """Completed orders, buyers, net revenue and average order value per traffic source and device."""
    orders = completed(current).select("traffic_source", "device_type", "customer_id",
                                       net_amount().alias("net_amount"))
    per = orders.groupBy("traffic_source", "device_type", "customer_id").agg(
        F.count("*").alias("n"), F.sum("net_amount").alias("rev"))
    g = per.groupBy("traffic_source", "device_type").agg(
        F.sum("n").cast("bigint").alias("orders"), F.count("customer_id").alias("buyers"),
        money_total("rev").alias("revenue"))
    return g.select("traffic_source", "device_type", "orders", "buyers", "revenue",
                    truncated_mean("revenue", "orders").alias("avg_order_value"))


def country_mismatch(current: DataFrame, customers_current: DataFrame) -> DataFrame:
    """Completed orders shipped outside the buyer's current home country, per country pair."""
    per = (completed(current).where(F.col("customer_id").isNotNull())
           .groupBy("customer_id", F.col("shipping_address_country").alias("shipping_country"))
           .agg(F.count("*").alias("n"), F.sum(net_amount()).alias("rev")))
    homes = customers_current.select("customer_id", F.col("country").alias("home_country"))
    j = per.join(homes, "customer_id", "inner").where(F.col("home_country") != F.col("shipping_country"))
    return j.groupBy("home_country", "shipping_country").agg(
        F.sum("n").cast("bigint").alias("orders"), F.count("*").alias("buyers"),
        money_total("rev").alias("revenue"))


# Reference SQL (DuckDB).
_BUYER_CTE = """
_buyers AS (SELECT * FROM completed_orders WHERE customer_id IS NOT NULL)
"""


def _c360_sql(as_of: str = "2026-01-02") -> str:
    return with_ctes(CURRENT_ORDERS_CTE, _BUYER_CTE, f"""
_m AS (
  SELECT customer_id, min(CAST(order_date AS DATE)) AS first_order_date,
         max(CAST(order_date AS DATE)) AS last_order_date,
         CAST(DATE '{as_of}' - max(CAST(order_date AS DATE)) AS BIGINT) AS days_since_last_order,
         count(*) AS total_orders, CAST(sum(net_amount) AS DECIMAL(18,2)) AS total_spent
  FROM _buyers WHERE CAST(order_date AS DATE) <= DATE '{as_of}' GROUP BY customer_id)""", """
customer_360 AS (
  SELECT customer_id, first_order_date, last_order_date, days_since_last_order, total_orders, total_spent,
         CAST(CAST(total_spent * 100 AS HUGEINT) // total_orders / 100 AS DECIMAL(10,2)) AS avg_order_value,
         '' AS favorite_category,
         CASE WHEN days_since_last_order <= 30 AND total_orders >= 10 THEN 'Champions'
              WHEN days_since_last_order <= 30 AND total_orders >= 5 THEN 'Loyal Customers'
              WHEN days_since_last_order <= 90 AND total_orders >= 3 THEN 'Potential Loyalists'
              WHEN days_since_last_order <= 90 AND total_orders = 1 THEN 'New Customers'
              WHEN days_since_last_order <= 180 THEN 'At Risk'
              WHEN days_since_last_order <= 365 THEN 'Cant Lose Them'
              ELSE 'Lost' END AS customer_segment,
         concat(CASE WHEN days_since_last_order <= 30 THEN '5' WHEN days_since_last_order <= 60 THEN '4'
                     WHEN days_since_last_order <= 90 THEN '3' WHEN days_since_last_order <= 180 THEN '2' ELSE '1' END,
                CASE WHEN total_orders >= 20 THEN '5' WHEN total_orders >= 10 THEN '4'
                     WHEN total_orders >= 5 THEN '3' WHEN total_orders >= 2 THEN '2' ELSE '1' END,
                CASE WHEN total_spent >= 5000 THEN '5' WHEN total_spent >= 2000 THEN '4'
                     WHEN total_spent >= 1000 THEN '3' WHEN total_spent >= 500 THEN '2' ELSE '1' END) AS rfm_score,
         0.0::DOUBLE AS churn_probability
  FROM _m)""", body="")


CUSTOMER_360_CTE_SQL = _c360_sql()
CUSTOMER_360_SQL = CUSTOMER_360_CTE_SQL + "SELECT * FROM customer_360"

FAVORITE_CATEGORY_SQL = with_ctes(CURRENT_ORDERS_CTE, _BUYER_CTE, """
_spend AS (SELECT b.customer_id, i.category, CAST(sum(i.total_price) AS DECIMAL(18,2)) AS spend
           FROM _buyers b JOIN raw_order_items i ON b.order_id = i.order_id GROUP BY 1, 2)""", body="""
SELECT customer_id, favorite_category, category_spend FROM (
  SELECT customer_id, category AS favorite_category, spend AS category_spend,
         row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, category COLLATE "C" ASC) AS rn
  FROM _spend) WHERE rn = 1""")

TOP_CUSTOMERS_SQL = with_ctes(CURRENT_ORDERS_CTE, _BUYER_CTE, body="""
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id COLLATE "C") AS INTEGER) AS rank,
       customer_id, total_spent, orders FROM (
  SELECT customer_id, CAST(sum(net_amount) AS DECIMAL(18,2)) AS total_spent, count(*) AS orders
  FROM _buyers GROUP BY customer_id)
ORDER BY rank LIMIT 100""")

SEGMENT_SUMMARY_SQL = CUSTOMER_360_CTE_SQL + """
SELECT customer_segment, count(*) AS customers, CAST(sum(total_spent) AS DECIMAL(18,2)) AS total_spent,
       CAST(CAST(sum(total_spent) * 100 AS HUGEINT) // count(*) / 100 AS DECIMAL(10,2)) AS avg_spent,
       count(*) / sum(count(*)) OVER () AS customer_share
FROM customer_360 GROUP BY customer_segment"""

SEGMENT_BY_COUNTRY_SQL = with_ctes(CUSTOMER_360_CTE_SQL[len("WITH "):].rstrip(), CURRENT_CUSTOMERS_CTE, body="""
SELECT c.country, s.customer_segment, count(*) AS customers, CAST(sum(s.total_spent) AS DECIMAL(18,2)) AS total_spent
FROM customer_360 s LEFT JOIN current_customers c ON s.customer_id = c.customer_id
GROUP BY 1, 2""")

PREMIUM_VS_STANDARD_SQL = with_ctes(CURRENT_ORDERS_CTE, _BUYER_CTE, CURRENT_CUSTOMERS_CTE, body="""
SELECT c.is_premium, count(DISTINCT b.customer_id) AS buyers, count(*) AS orders,
       CAST(sum(b.net_amount) AS DECIMAL(18,2)) AS revenue,
       CAST(CAST(sum(b.net_amount) * 100 AS HUGEINT) // count(*) / 100 AS DECIMAL(10,2)) AS avg_order_value
FROM _buyers b LEFT JOIN current_customers c ON b.customer_id = c.customer_id GROUP BY 1""")

STATED_VS_COMPUTED_LTV_SQL = with_ctes(CURRENT_ORDERS_CTE, CURRENT_CUSTOMERS_CTE, """
_spend AS (SELECT customer_id, sum(net_amount) AS spend FROM completed_orders GROUP BY 1)""", body="""
SELECT c.customer_id, c.customer_lifetime_value AS stated_ltv,
       CAST(coalesce(s.spend, 0) AS DECIMAL(18,2)) AS computed_spend,
       CAST(c.customer_lifetime_value - coalesce(s.spend, 0) AS DECIMAL(18,2)) AS difference
FROM current_customers c LEFT JOIN _spend s ON c.customer_id = s.customer_id""")

REPEAT_PURCHASE_RATE_SQL = with_ctes(CURRENT_ORDERS_CTE, _BUYER_CTE, """
_cm AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM _buyers)""", """
_f AS (SELECT customer_id, min(month) AS first_month FROM _cm GROUP BY 1)""", body="""
SELECT m.month, count(*) AS buyers, count(*) FILTER (WHERE f.first_month < m.month) AS repeat_buyers,
       (count(*) FILTER (WHERE f.first_month < m.month)) / count(*) AS repeat_rate
FROM _cm m JOIN _f f USING (customer_id) GROUP BY 1""")

INTERPURCHASE_GAPS_SQL = with_ctes(CURRENT_ORDERS_CTE, _BUYER_CTE, """
_d AS (SELECT customer_id, CAST(order_date AS DATE) AS d,
              CAST(order_date AS DATE) - lag(CAST(order_date AS DATE)) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
       FROM _buyers)""", body="""
SELECT customer_id, count(*) AS orders, count(*) - 1 AS gaps,
       CAST(sum(gap) AS DOUBLE) / (count(*) - 1) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM _d GROUP BY customer_id HAVING count(*) >= 2""")

NEW_VS_RETURNING_DAILY_SQL = with_ctes(CURRENT_ORDERS_CTE, _BUYER_CTE, """
_f AS (SELECT customer_id, min(CAST(order_date AS DATE)) AS first_day FROM _buyers GROUP BY 1)""", body="""
SELECT CAST(b.order_date AS DATE) AS date,
       count(DISTINCT b.customer_id) FILTER (WHERE f.first_day = CAST(b.order_date AS DATE)) AS new_customers,
       count(DISTINCT b.customer_id) FILTER (WHERE f.first_day <> CAST(b.order_date AS DATE)) AS returning_customers,
       CAST(coalesce(sum(b.net_amount) FILTER (WHERE f.first_day = CAST(b.order_date AS DATE)), 0) AS DECIMAL(18,2)) AS new_revenue,
       CAST(coalesce(sum(b.net_amount) FILTER (WHERE f.first_day <> CAST(b.order_date AS DATE)), 0) AS DECIMAL(18,2)) AS returning_revenue
FROM _buyers b JOIN _f f USING (customer_id) GROUP BY 1""")

AGE_BAND_REVENUE_SQL = with_ctes(CURRENT_ORDERS_CTE, _BUYER_CTE, CURRENT_CUSTOMERS_CTE, body="""
SELECT CASE WHEN c.age BETWEEN 18 AND 24 THEN '18-24' WHEN c.age BETWEEN 25 AND 34 THEN '25-34'
            WHEN c.age BETWEEN 35 AND 44 THEN '35-44' WHEN c.age BETWEEN 45 AND 54 THEN '45-54'
            WHEN c.age BETWEEN 55 AND 64 THEN '55-64' WHEN c.age BETWEEN 65 AND 100 THEN '65-100'
            ELSE 'unknown' END AS age_band,
       count(DISTINCT b.customer_id) AS buyers, count(*) AS orders, CAST(sum(b.net_amount) AS DECIMAL(18,2)) AS revenue
FROM _buyers b LEFT JOIN current_customers c ON b.customer_id = c.customer_id GROUP BY 1""")

CHANNEL_PERFORMANCE_SQL = with_ctes(CURRENT_ORDERS_CTE, body="""
SELECT traffic_source, device_type, count(*) AS orders, count(DISTINCT customer_id) AS buyers,
       CAST(sum(net_amount) AS DECIMAL(18,2)) AS revenue,
       CAST(CAST(sum(net_amount) * 100 AS HUGEINT) // count(*) / 100 AS DECIMAL(10,2)) AS avg_order_value
FROM completed_orders GROUP BY 1, 2""")

COUNTRY_MISMATCH_SQL = with_ctes(CURRENT_ORDERS_CTE, CURRENT_CUSTOMERS_CTE, body="""
SELECT c.country AS home_country, o.shipping_address_country AS shipping_country, count(*) AS orders,
       count(DISTINCT o.customer_id) AS buyers, CAST(sum(o.net_amount) AS DECIMAL(18,2)) AS revenue
FROM completed_orders o JOIN current_customers c ON o.customer_id = c.customer_id
WHERE c.country <> o.shipping_address_country GROUP BY 1, 2""")
