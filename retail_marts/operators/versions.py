"""Current versions of versioned rows.

Every raw table holds one row per entity per load, stamped by `created_at`.
The current version of an entity is its row with the latest stamp. Exact
repeats of that row count once; if rows that differ in any column share the
latest stamp, the entity is ambiguous and left out rather than resolved
arbitrarily.

Plan shape: one hash exchange on the key, one sort on (key, stamp desc), two
window passes over the already-sorted partitions, no further shuffles. The key
is near-unique (a handful of versions per order), so no partition is hot.
The result stays hash-partitioned by the key, so a later join or aggregate on
it reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: str | Sequence[str], version: str = "created_at") -> DataFrame:
    """Newest row per key; ties between differing rows drop the key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = df.columns
    whole = Window.partitionBy(*keys).orderBy(F.col(version).desc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    newest = (df.withColumn("_newest", F.max(version).over(whole))
              .where(F.col(version) == F.col("_newest"))
              .drop("_newest"))
    row = F.struct(*[F.col(c) for c in cols])
    checked = newest.select(
        *cols,
        F.min(row).over(whole).alias("_lo"),
        F.max(row).over(whole).alias("_hi"),
        F.row_number().over(ordered).alias("_rn"))
    return checked.where((F.col("_rn") == 1) & F.col("_lo").eqNullSafe(F.col("_hi"))).select(*cols)


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order_id: its current version, values unchanged."""
    return latest_version(raw_orders, "order_id")


def completed(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'completed' (case and spaces count)."""
    return orders.where(F.col("status") == "completed")


def current_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer_id: its current version."""
    return latest_version(raw_customers, "customer_id")


def current_products(raw_products: DataFrame) -> DataFrame:
    """One row per product_id: its current catalogue entry."""
    return latest_version(raw_products, "product_id")


def version_history(df: DataFrame, keys: str | Sequence[str], version: str = "created_at") -> DataFrame:
    """Distinct versions with validity ranges [valid_from, valid_to).

    valid_to is the next later stamp of the same key, null for the newest
    stamp. Rows sharing a stamp share the range. The range end is found
    per distinct (key, stamp) pair, so the window works on stamps, not rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = df.distinct()
    stamps = rows.select(*keys, version).distinct()
    w = Window.partitionBy(*keys).orderBy(version)
    ranges = stamps.withColumn("valid_to", F.lead(version).over(w))
    out = rows.join(ranges, [*keys, version], "inner")
    data_cols = [c for c in df.columns if c != version]
    return out.select(*data_cols,
                      F.col(version).alias("valid_from"),
                      F.col("valid_to"),
                      F.col("valid_to").isNull().alias("is_current"))


def customer_history(raw_customers: DataFrame) -> DataFrame:
    return version_history(raw_customers, "customer_id")


# Reference SQL (DuckDB) for the current version of each order.
CURRENT_ORDERS_CTE = """
_orders_newest AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(created_at) OVER (PARTITION BY order_id) AS _mx FROM raw_orders) t
  WHERE created_at = _mx),
_orders_distinct AS (SELECT DISTINCT * FROM _orders_newest),
current_orders AS (
  SELECT * FROM _orders_distinct
  WHERE order_id IN (SELECT order_id FROM _orders_distinct GROUP BY order_id HAVING count(*) = 1)),
completed_orders AS (
  SELECT *, total_amount - coalesce(discount_amount, 0) AS net_amount
  FROM current_orders WHERE status = 'completed')
"""

CURRENT_CUSTOMERS_CTE = """
_cust_newest AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(created_at) OVER (PARTITION BY customer_id) AS _mx FROM raw_customers) t
  WHERE created_at = _mx),
_cust_distinct AS (SELECT DISTINCT * FROM _cust_newest),
current_customers AS (
  SELECT * FROM _cust_distinct
  WHERE customer_id IN (SELECT customer_id FROM _cust_distinct GROUP BY customer_id HAVING count(*) = 1))
"""

CURRENT_PRODUCTS_CTE = """
_prod_newest AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(created_at) OVER (PARTITION BY product_id) AS _mx FROM raw_products) t
  WHERE created_at = _mx),
_prod_distinct AS (SELECT DISTINCT * FROM _prod_newest),
current_products AS (
  SELECT * FROM _prod_distinct
  WHERE product_id IN (SELECT product_id FROM _prod_distinct GROUP BY product_id HAVING count(*) = 1))
"""


def with_ctes(*ctes: str, body: str) -> str:
    """Prefix a query with shared common table expressions."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body


CURRENT_ORDERS_SQL = with_ctes(CURRENT_ORDERS_CTE, body="SELECT * FROM current_orders")
CURRENT_CUSTOMERS_SQL = with_ctes(CURRENT_CUSTOMERS_CTE, body="SELECT * FROM current_customers")
CURRENT_PRODUCTS_SQL = with_ctes(CURRENT_PRODUCTS_CTE, body="SELECT * FROM current_products")

CUSTOMER_HISTORY_SQL = """
WITH rows_ AS (SELECT DISTINCT * FROM raw_customers),
stamps AS (SELECT DISTINCT customer_id, created_at FROM raw_customers),
ranges AS (SELECT customer_id, created_at,
                  lead(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS valid_to
           FROM stamps)
SELECT r.* EXCLUDE (created_at), r.created_at AS valid_from, g.valid_to, g.valid_to IS NULL AS is_current
FROM rows_ r JOIN ranges g ON r.customer_id = g.customer_id AND r.created_at = g.created_at
"""
