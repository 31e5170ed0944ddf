"""How each day's sales changed after they were first reported.

A day is first reported at the end of the following day, from the rows loaded
by then. Late orders, status changes and discounts alter it afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import day
from ..functions.money import TOTAL, net_amount
from .versions import CURRENT_ORDERS_CTE, completed, current_orders, latest_version, with_ctes


def first_reported(raw_orders: DataFrame) -> DataFrame:
    """(order_id, date, net) of the completed orders that the first report of each day counted.

    Every order is judged once for each day that its versions name, as later
    versions may move it to another day. All steps share one shuffle by order.
    """
    days = F.collect_set(day("order_date")).over(Window.partitionBy("order_id"))
    known = raw_orders.withColumn("days", days).withColumn("date", F.explode("days")).drop("days").where(
        F.col("created_at") < F.date_add("date", 2).cast("timestamp_ntz"))
    return completed(latest_version(known, ["order_id", "date"])).where(day("order_date") == F.col("date")).select(
        "order_id", "date", net_amount().alias("net"))


def sales_restatement(raw_orders: DataFrame) -> DataFrame:
    """Orders and net revenue per day as first reported and as known now."""
    now = completed(current_orders(raw_orders)).where("order_date IS NOT NULL").select(
        "order_id", day("order_date").alias("date"), net_amount().alias("final_net"), F.lit(True).alias("final"))
    then = first_reported(raw_orders).select(
        "order_id", "date", F.col("net").alias("reported_net"), F.lit(True).alias("reported"))

    def revenue(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)

    g = now.join(then, ["order_id", "date"], "full").groupBy("date").agg(
        F.count("reported").alias("reported_orders"), F.count("final").alias("final_orders"),
        F.count(F.when(F.col("reported").isNull(), 1)).alias("orders_added"),
        F.count(F.when(F.col("final").isNull(), 1)).alias("orders_removed"),
        revenue("reported_net").alias("reported_revenue"), revenue("final_net").alias("final_revenue"))
    return g.withColumn("revenue_change", (F.col("final_revenue") - F.col("reported_revenue")).cast(TOTAL))


# Reference SQL (DuckDB).
SALES_RESTATEMENT_SQL = with_ctes(CURRENT_ORDERS_CTE, """
_days AS (SELECT DISTINCT order_id, CAST(order_date AS DATE) AS d FROM raw_orders WHERE order_date IS NOT NULL)""", """
_known AS (SELECT DISTINCT r.*, d FROM raw_orders r JOIN _days USING (order_id) WHERE r.created_at < d + INTERVAL 2 DAY)""", """
_newest AS (SELECT * FROM _known QUALIFY created_at = max(created_at) OVER (PARTITION BY order_id, d))""", """
_single AS (SELECT * FROM _newest QUALIFY count(*) OVER (PARTITION BY order_id, d) = 1)""", """
_then AS (SELECT order_id, d, total_amount - coalesce(discount_amount, 0) AS net FROM _single
          WHERE status = 'completed' AND CAST(order_date AS DATE) = d)""", """
_now AS (SELECT order_id, CAST(order_date AS DATE) AS d, net_amount AS net FROM completed_orders
         WHERE order_date IS NOT NULL)""", body="""
SELECT d AS date, count(t.net) AS reported_orders, count(n.net) AS final_orders,
       count(*) FILTER (WHERE t.order_id IS NULL) AS orders_added,
       count(*) FILTER (WHERE n.order_id IS NULL) AS orders_removed,
       CAST(coalesce(sum(t.net), 0) AS DECIMAL(18,2)) AS reported_revenue,
       CAST(coalesce(sum(n.net), 0) AS DECIMAL(18,2)) AS final_revenue,
       CAST(coalesce(sum(n.net), 0) - coalesce(sum(t.net), 0) AS DECIMAL(18,2)) AS revenue_change
FROM _now n FULL JOIN _then t USING (order_id, d) GROUP BY 1""")
