"""Sold lines with the customer record and catalogue entry in force when the order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import TOTAL
from .versions import CURRENT_ORDERS_CTE, completed, with_ctes


def periods(rows: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """One row per key and stamp: key, valid_from, valid_to and `columns` (source name to new name).

    Where differing rows share a stamp, the columns are null for that period.
    Periods of one key never overlap.
    """
    whole = F.struct(*rows.columns)
    stamps = rows.groupBy(key, F.col("created_at").alias("valid_from")).agg(
        F.min(whole).alias("low"), F.max(whole).alias("high"))
    later = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    one = F.col("low").eqNullSafe(F.col("high"))
    return stamps.select(key, "valid_from", later.alias("valid_to"),
                         *[F.when(one, F.col(f"low.{old}")).alias(new) for old, new in columns.items()])


def in_force(rows: DataFrame, ranges: DataFrame, key: str, at: str) -> DataFrame:
    """Left join of `rows` with the period of `ranges` that holds their time `at`; no row is lost or multiplied."""
    r = ranges.withColumnRenamed(key, "_key")
    match = ((F.col(key) == F.col("_key")) & (F.col(at) >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))))
    return rows.join(r, match, "left").drop("_key", "valid_from", "valid_to")


def sales_line_facts(current: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per line of a completed current order; `customers` and `products` hold all versions.

    Customers are joined to orders rather than lines, and lines meet orders on the order id.
    """
    people = periods(customers, "customer_id", {"country": "customer_country", "is_premium": "is_premium"})
    catalogue = periods(products, "product_id", {"category": "catalog_category", "unit_price": "list_price",
                                                 "unit_cost": "unit_cost"})
    orders = in_force(completed(current).select("order_id", "order_date", "customer_id", "traffic_source"),
                      people, "customer_id", "order_date")
    lines = items.select("order_id", "product_id", "category", F.col("quantity").cast("bigint").alias("quantity"),
                         "unit_price", "total_price").join(orders, "order_id")
    cost = F.col("quantity").cast("decimal(20,0)") * F.col("unit_cost")
    return in_force(lines, catalogue, "product_id", "order_date").select(
        "order_id", "order_date", "customer_id", "traffic_source", "product_id", "category", "quantity", "unit_price",
        "total_price", "customer_country", "is_premium", "catalog_category", "list_price", "unit_cost",
        (F.col("total_price") - cost).cast(TOTAL).alias("margin"))


# Reference SQL (DuckDB).
SALES_LINE_FACTS_SQL = with_ctes(CURRENT_ORDERS_CTE, """
_people AS (SELECT customer_id, created_at AS f, lead(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS t,
                   CASE WHEN count(*) = 1 THEN any_value(country) END AS customer_country,
                   CASE WHEN count(*) = 1 THEN any_value(is_premium) END AS is_premium
            FROM (SELECT DISTINCT * FROM raw_customers) GROUP BY customer_id, created_at)""", """
_goods AS (SELECT product_id, created_at AS f, lead(created_at) OVER (PARTITION BY product_id ORDER BY created_at) AS t,
                  CASE WHEN count(*) = 1 THEN any_value(category) END AS catalog_category,
                  CASE WHEN count(*) = 1 THEN any_value(unit_price) END AS list_price,
                  CASE WHEN count(*) = 1 THEN any_value(unit_cost) END AS unit_cost
           FROM (SELECT DISTINCT * FROM raw_products) GROUP BY product_id, created_at)""", body="""
SELECT o.order_id, o.order_date, o.customer_id, o.traffic_source, i.product_id, i.category,
       CAST(i.quantity AS BIGINT) AS quantity, i.unit_price, i.total_price, c.customer_country, c.is_premium,
       p.catalog_category, p.list_price, p.unit_cost,
       CAST(i.total_price - i.quantity * p.unit_cost AS DECIMAL(18,2)) AS margin
FROM raw_order_items i JOIN completed_orders o ON i.order_id = o.order_id
LEFT JOIN _people c ON c.customer_id = o.customer_id AND o.order_date >= c.f AND (c.t IS NULL OR o.order_date < c.t)
LEFT JOIN _goods p ON p.product_id = i.product_id AND o.order_date >= p.f AND (p.t IS NULL OR o.order_date < p.t)""")
