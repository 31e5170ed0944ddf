"""Checks and operational reports over the raw tables.

These run before the marts: missing values, broken keys, line amounts that
do not add up, orders loaded more than once or late, and order status flow.
Each is one or two aggregates over a single scan; none needs more than the
columns it reports on, so the Parquet reader prunes the rest.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.dates import as_date, day, month_key, month_start, weekday
from ..functions.money import TOTAL, WHOLE, money_total, net_amount, safe_ratio, truncated_mean
from .versions import CURRENT_ORDERS_CTE, completed, with_ctes

DEFAULT_AS_OF = dt.date(2026, 1, 2)

# Business key formats (ASCII digits, exact case).
ORDER_ID_PATTERN = r"^ORD[0-9]{8}[0-9]+\z"
# Order ids whose embedded date is surely one: all but those of 29 February.
USUAL_ORDER_ID_PATTERN = (r"^ORD[0-9]{4}(?:(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)"
                          r"|(?:0[13578]|1[02])31)[0-9]+\z")
CUSTOMER_ID_PATTERN = r"^CUST[0-9]+\z"
PRODUCT_ID_PATTERN = r"^PROD[0-9]{5,}\z"
LATE_HOURS = 36


def order_id_ok(c: F.Column) -> F.Column:
    embedded = F.substring(c, 4, 8)
    dated = c.rlike(ORDER_ID_PATTERN) & F.try_to_timestamp(embedded, F.lit("yyyyMMdd")).isNotNull()
    return c.rlike(USUAL_ORDER_ID_PATTERN) | dated  # parsing dates is slow, so few ids come to it


def dated_order_id_ok(c: F.Column) -> F.Column:
    """Whether an order id is sound and names the day of order_date."""
    ordered = day("order_date")
    digits = F.year(ordered).cast("bigint") * 10000 + F.month(ordered) * 100 + F.dayofmonth(ordered)
    return order_id_ok(c) & (F.substring(c, 4, 8).try_cast("bigint") == digits)


def key_format_check(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Business keys that break the key formats, with the rows holding each bad value."""
    def bad(df, table, column, ok):
        c = F.col(column)
        return (df.where(c.isNotNull() & ~ok)
                .groupBy(c.alias("bad_value")).agg(F.count("*").alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "bad_value", "rows"))

    oid = F.col("order_id")
    parts = [
        bad(orders, "raw_orders", "order_id", dated_order_id_ok(oid)),
        bad(orders, "raw_orders", "customer_id", F.col("customer_id").rlike(CUSTOMER_ID_PATTERN)),
        bad(items, "raw_order_items", "order_id", order_id_ok(oid)),
        bad(items, "raw_order_items", "product_id", F.col("product_id").rlike(PRODUCT_ID_PATTERN)),
        bad(customers, "raw_customers", "customer_id", F.col("customer_id").rlike(CUSTOMER_ID_PATTERN)),
        bad(products, "raw_products", "product_id", F.col("product_id").rlike(PRODUCT_ID_PATTERN)),
    ]
    return reduce(DataFrame.unionByName, parts)


def order_totals_check(current: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders whose stored total differs from the sum of their lines' price x quantity."""
    lines = items.groupBy("order_id").agg(
        F.sum(F.col("unit_price").cast("decimal(28,2)") * F.col("quantity")).cast(TOTAL).alias("lines_amount"))
    j = current.select("order_id", "total_amount").join(lines, "order_id", "inner")
    return j.where(F.col("total_amount") != F.col("lines_amount")).select(
        "order_id", "total_amount", "lines_amount",
        (F.col("total_amount") - F.col("lines_amount")).cast(TOTAL).alias("difference"))


def orphan_lines(raw_orders: DataFrame, current: DataFrame, items: DataFrame) -> DataFrame:
    """Lines whose order never arrived, and completed current orders without lines."""
    known = raw_orders.select("order_id")
    per_order = items.groupBy("order_id").agg(F.count("*").alias("line_rows"))
    lost = per_order.join(known, "order_id", "left_anti").select(
        "order_id", F.lit("line_without_order").alias("issue"), "line_rows")
    empty = completed(current).select("order_id").join(per_order, "order_id", "left_anti").select(
        "order_id", F.lit("order_without_lines").alias("issue"), F.lit(0).cast("bigint").alias("line_rows"))
    return lost.unionByName(empty)


def line_price_check(items: DataFrame) -> DataFrame:
    """Line rows whose stored amount differs from unit price x quantity (computed exactly)."""
    expected = (F.col("unit_price").cast("decimal(28,2)") * F.col("quantity")).cast(TOTAL)
    return items.where(F.col("total_price") != expected).select(
        "order_id", "product_id", "quantity", "unit_price", "total_price", expected.alias("expected_price"))


def duplicate_order_report(raw_orders: DataFrame) -> DataFrame:
    """Orders loaded more than once: rows, versions, exact repeats and status changes."""
    def different(c: F.Column | str) -> F.Column:
        return F.size(F.collect_set(c)).cast("bigint")  # an order has a handful of versions

    g = raw_orders.groupBy("order_id").agg(
        F.count("*").alias("rows"), different(F.struct(*raw_orders.columns)).alias("_distinct"),
        different("created_at").alias("versions"), different("status").alias("statuses"),
        F.min("created_at").alias("first_loaded"), F.max("created_at").alias("last_loaded"))
    return g.where(F.col("rows") > 1).select(
        "order_id", F.col("rows").cast("bigint").alias("rows"), "versions",
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("exact_repeats"), "statuses",
        "first_loaded", "last_loaded", (F.col("statuses") > 1).alias("status_changed"))


def late_arrival_report(raw_orders: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Per order day: orders, those first loaded more than `late_hours` after they were placed."""
    first = raw_orders.groupBy("order_id").agg(F.min(F.struct("created_at", "order_date")).alias("f"))
    micros = F.timestamp_diff("MICROSECOND", F.col("f.order_date"), F.col("f.created_at"))
    lag = F.floor(micros / 3_600_000_000).cast("bigint")
    per = first.select(day("f.order_date").alias("order_day"), lag.alias("lag_hours"))
    g = per.groupBy("order_day").agg(
        F.count("*").alias("orders"), F.count(F.when(F.col("lag_hours") > late_hours, 1)).alias("late_orders"),
        F.max("lag_hours").alias("max_lag_hours"))
    return g.withColumn("late_share", (F.col("late_orders") / F.col("orders")).cast("double"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls and empty strings per column of each table, one aggregate pass per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count("*").alias("_rows")]
        for f in df.schema.fields:
            aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n_{f.name}"))
            empty = (F.count(F.when(F.col(f.name) == "", 1)) if isinstance(f.dataType, StringType)
                     else F.lit(0).cast("bigint"))
            aggs.append(empty.alias(f"e_{f.name}"))
        one = df.agg(*aggs)
        entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("null_rows"),
                                     F.col(f"e_{f.name}").cast("bigint").alias("empty_strings"))
                            for f in df.schema.fields])
        parts.append(one.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                F.explode(entries).alias("e")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "e.column_name", "rows", "e.null_rows",
                      safe_ratio(F.col("e.null_rows"), F.col("rows")).alias("null_share"), "e.empty_strings")


def order_status_changes(raw_orders: DataFrame) -> DataFrame:
    """Consecutive status transitions across loads, per (from, to) pair.

    Exact repeats count once; an order whose rows disagree on status at one
    stamp is skipped. The window runs over distinct (order, stamp) rows.
    """
    stamps = raw_orders.select("order_id", "created_at", "status").distinct()
    per_stamp = stamps.groupBy("order_id", "created_at").agg(
        F.count("*").alias("_k"), F.first("status", ignorenulls=False).alias("status"))
    w_order = Window.partitionBy("order_id")
    clean = per_stamp.withColumn("_bad", F.max("_k").over(w_order)).where(F.col("_bad") == 1)
    w = Window.partitionBy("order_id").orderBy("created_at")
    steps = clean.select("order_id", "created_at", "status",
                         F.lag("status").over(w).alias("from_status"),
                         F.lag("created_at").over(w).alias("from_at"),
                         F.row_number().over(w).alias("_i"))
    moves = steps.where((F.col("_i") > 1) & ~F.col("from_status").eqNullSafe(F.col("status")))
    days = F.datediff(F.to_date("created_at"), F.to_date("from_at"))
    return moves.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count("*").alias("transitions"), F.count_distinct("order_id").alias("orders"),
        F.avg(days).cast("double").alias("avg_days"))


def status_mix_daily(current: DataFrame) -> DataFrame:
    """Current orders and gross value per (day, exact status)."""
    return current.groupBy(day("order_date").alias("date"), "status").agg(
        F.count("*").alias("orders"), money_total("total_amount").alias("gross"))


def cancellation_rate_by_payment(current: DataFrame) -> DataFrame:
    """Cancelled share of decided (completed or cancelled) orders per payment method."""
    decided = current.where(F.col("status").isin("completed", "cancelled"))
    g = decided.groupBy("payment_method").agg(
        F.count("*").alias("decided"), F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"))
    return g.withColumn("cancel_rate", (F.col("cancelled") / F.col("decided")).cast("double"))


def discount_impact(current: DataFrame) -> DataFrame:
    """Discounted orders and the share of gross value given away, per month."""
    o = completed(current).select("order_date", "total_amount",
                                  F.coalesce("discount_amount", F.lit(0).cast("decimal(10,2)")).alias("disc"))
    g = o.groupBy(month_start("order_date").alias("month")).agg(
        F.count("*").alias("orders"), F.count(F.when(F.col("disc") > 0, 1)).alias("discounted_orders"),
        money_total("total_amount").alias("gross"), money_total("disc").alias("discount"))
    return g.withColumn("discount_rate", safe_ratio(F.col("discount"), F.col("gross")))


def shipping_by_country(current: DataFrame) -> DataFrame:
    """Orders, shipping revenue, free-shipping orders and average charge per destination country."""
    g = completed(current).groupBy("shipping_address_country").agg(
        F.count("*").alias("orders"), money_total("shipping_cost").alias("shipping_revenue"),
        F.count(F.when(F.col("shipping_cost") == 0, 1)).alias("free_shipping_orders"))
    return g.select("shipping_address_country", "orders", "shipping_revenue", "free_shipping_orders",
                    truncated_mean("shipping_revenue", "orders").alias("avg_shipping"))


def hourly_order_profile(current: DataFrame) -> DataFrame:
    """Completed orders and net revenue per hour of day, with each hour's share of orders."""
    g = completed(current).groupBy(F.hour("order_date").cast("int").alias("hour")).agg(
        F.count("*").alias("orders"), money_total(net_amount()).alias("revenue"))
    return g.withColumn("share", (F.col("orders") / F.sum("orders").over(Window.partitionBy())).cast("double"))


def order_calendar(current: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calendar attributes of each current order."""
    as_of = as_date(as_of)
    wd = weekday("order_date")
    return current.select(
        "order_id", day("order_date").alias("order_day"), month_start("order_date").alias("month_start"),
        month_key("order_date").alias("month_key"), wd.alias("weekday"), wd.isin(5, 6).alias("is_weekend"),
        F.datediff(F.lit(as_of), day("order_date")).cast("int").alias("days_to_as_of"))


def basket_size_distribution(current: DataFrame, items: DataFrame) -> DataFrame:
    """Completed orders by (line rows, distinct products), with share and net revenue."""
    orders = completed(current).select("order_id", net_amount().alias("net"))
    per_product = items.join(orders, "order_id").groupBy("order_id", "product_id").agg(
        F.count("*").alias("_n"), F.min("net").alias("net"))
    per_order = per_product.groupBy("order_id").agg(F.sum("_n").cast("bigint").alias("line_rows"),
                                                    F.count("*").cast("bigint").alias("distinct_products"),
                                                    F.min("net").alias("net"))
    g = per_order.groupBy("line_rows", "distinct_products").agg(
        F.count("*").alias("orders"), money_total("net").alias("revenue"))
    share = (F.col("orders") / F.sum("orders").over(Window.partitionBy())).cast("double")
    return g.select("line_rows", "distinct_products", "orders", share.alias("order_share"), "revenue")


# Reference SQL (DuckDB).
KEY_FORMAT_CHECK_SQL = """
WITH parts AS (
  SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, order_id AS v,
         regexp_full_match(order_id, 'ORD[0-9]{8}[0-9]+')
           AND try_strptime(substr(order_id, 4, 8), '%Y%m%d') IS NOT NULL
           AND CAST(try_strptime(substr(order_id, 4, 8), '%Y%m%d') AS DATE) = CAST(order_date AS DATE) AS ok
  FROM raw_orders WHERE order_id IS NOT NULL
  UNION ALL SELECT 'raw_orders', 'customer_id', customer_id, regexp_full_match(customer_id, 'CUST[0-9]+')
  FROM raw_orders WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'raw_order_items', 'order_id', order_id,
         regexp_full_match(order_id, 'ORD[0-9]{8}[0-9]+') AND try_strptime(substr(order_id, 4, 8), '%Y%m%d') IS NOT NULL
  FROM raw_order_items WHERE order_id IS NOT NULL
  UNION ALL SELECT 'raw_order_items', 'product_id', product_id, regexp_full_match(product_id, 'PROD[0-9]{5,}')
  FROM raw_order_items WHERE product_id IS NOT NULL
  UNION ALL SELECT 'raw_customers', 'customer_id', customer_id, regexp_full_match(customer_id, 'CUST[0-9]+')
  FROM raw_customers WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'raw_products', 'product_id', product_id, regexp_full_match(product_id, 'PROD[0-9]{5,}')
  FROM raw_products WHERE product_id IS NOT NULL)
SELECT table_name, column_name, v AS bad_value, count(*) AS rows FROM parts WHERE NOT ok GROUP BY 1, 2, 3
"""

ORDER_TOTALS_CHECK_SQL = with_ctes(CURRENT_ORDERS_CTE, """
_l AS (SELECT order_id, CAST(sum(unit_price * quantity) AS DECIMAL(18,2)) AS lines_amount
       FROM raw_order_items GROUP BY 1)""", body="""
SELECT o.order_id, o.total_amount, l.lines_amount, CAST(o.total_amount - l.lines_amount AS DECIMAL(18,2)) AS difference
FROM current_orders o JOIN _l l ON o.order_id = l.order_id WHERE o.total_amount <> l.lines_amount""")

ORPHAN_LINES_SQL = with_ctes(CURRENT_ORDERS_CTE, body="""
SELECT order_id, 'line_without_order' AS issue, count(*) AS line_rows FROM raw_order_items
WHERE order_id NOT IN (SELECT order_id FROM raw_orders) GROUP BY 1
UNION ALL
SELECT order_id, 'order_without_lines', CAST(0 AS BIGINT) FROM completed_orders
WHERE order_id NOT IN (SELECT order_id FROM raw_order_items)""")

LINE_PRICE_CHECK_SQL = """
SELECT order_id, product_id, quantity, unit_price, total_price,
       CAST(unit_price * quantity AS DECIMAL(18,2)) AS expected_price
FROM raw_order_items WHERE total_price <> unit_price * quantity
"""

DUPLICATE_ORDER_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM raw_orders GROUP BY ALL)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS rows, count(DISTINCT created_at) AS versions,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats, count(DISTINCT status) AS statuses,
       min(created_at) AS first_loaded, max(created_at) AS last_loaded, count(DISTINCT status) > 1 AS status_changed
FROM d GROUP BY order_id HAVING sum(copies) > 1
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (SELECT order_id, arg_min(order_date, (created_at, order_date)) AS od, min(created_at) AS fl
           FROM raw_orders GROUP BY 1),
l AS (SELECT CAST(od AS DATE) AS order_day,
             CAST(floor(date_diff('second', od, fl) / 3600) AS BIGINT) AS lag_hours FROM f)
SELECT order_day, count(*) AS orders, count(*) FILTER (WHERE lag_hours > 36) AS late_orders,
       max(lag_hours) AS max_lag_hours, (count(*) FILTER (WHERE lag_hours > 36)) / count(*) AS late_share
FROM l GROUP BY 1
"""

STATUS_MIX_DAILY_SQL = with_ctes(CURRENT_ORDERS_CTE, body="""
SELECT CAST(order_date AS DATE) AS date, status, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS gross
FROM current_orders GROUP BY 1, 2""")

CANCELLATION_RATE_BY_PAYMENT_SQL = with_ctes(CURRENT_ORDERS_CTE, body="""
SELECT payment_method, count(*) AS decided, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       (count(*) FILTER (WHERE status = 'cancelled')) / count(*) AS cancel_rate
FROM current_orders WHERE status IN ('completed', 'cancelled') GROUP BY 1""")

DISCOUNT_IMPACT_SQL = with_ctes(CURRENT_ORDERS_CTE, body="""
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
       count(*) FILTER (WHERE coalesce(discount_amount, 0) > 0) AS discounted_orders,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS gross,
       CAST(sum(coalesce(discount_amount, 0)) AS DECIMAL(18,2)) AS discount,
       CASE WHEN sum(total_amount) > 0
            THEN CAST(sum(coalesce(discount_amount, 0)) AS DOUBLE) / CAST(sum(total_amount) AS DOUBLE)
            ELSE 0 END AS discount_rate
FROM completed_orders GROUP BY 1""")

SHIPPING_BY_COUNTRY_SQL = with_ctes(CURRENT_ORDERS_CTE, body="""
SELECT shipping_address_country, count(*) AS orders, CAST(sum(shipping_cost) AS DECIMAL(18,2)) AS shipping_revenue,
       count(*) FILTER (WHERE shipping_cost = 0) AS free_shipping_orders,
       CAST(CAST(sum(shipping_cost) * 100 AS HUGEINT) // count(*) / 100 AS DECIMAL(10,2)) AS avg_shipping
FROM completed_orders GROUP BY 1""")

HOURLY_ORDER_PROFILE_SQL = with_ctes(CURRENT_ORDERS_CTE, body="""
SELECT CAST(hour(order_date) AS INTEGER) AS hour, count(*) AS orders,
       CAST(sum(net_amount) AS DECIMAL(18,2)) AS revenue, count(*) / sum(count(*)) OVER () AS share
FROM completed_orders GROUP BY 1""")

ORDER_CALENDAR_SQL = with_ctes(CURRENT_ORDERS_CTE, body="""
SELECT order_id, CAST(order_date AS DATE) AS order_day, date_trunc('month', order_date)::DATE AS month_start,
       CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS month_key,
       CAST(isodow(order_date) - 1 AS INTEGER) AS weekday, isodow(order_date) >= 6 AS is_weekend,
       CAST(DATE '2026-01-02' - CAST(order_date AS DATE) AS INTEGER) AS days_to_as_of
FROM current_orders""")

BASKET_SIZE_DISTRIBUTION_SQL = with_ctes(CURRENT_ORDERS_CTE, """
_b AS (SELECT order_id, count(*) AS line_rows, count(DISTINCT product_id) AS distinct_products
       FROM raw_order_items GROUP BY 1)""", body="""
SELECT b.line_rows, b.distinct_products, count(*) AS orders, count(*) / sum(count(*)) OVER () AS order_share,
       CAST(sum(o.net_amount) AS DECIMAL(18,2)) AS revenue
FROM completed_orders o JOIN _b b ON o.order_id = b.order_id GROUP BY 1, 2""")

VALIDATE_RAW_ORDERS_SQL = """
SELECT order_id, created_at, concat_ws(',',
  CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END,
  CASE WHEN order_date IS NULL THEN 'order_date' END, CASE WHEN status IS NULL THEN 'status' END,
  CASE WHEN total_amount IS NULL THEN 'total_amount' END, CASE WHEN discount_amount IS NULL THEN 'discount_amount' END,
  CASE WHEN shipping_cost IS NULL THEN 'shipping_cost' END, CASE WHEN payment_method IS NULL THEN 'payment_method' END,
  CASE WHEN shipping_address_city IS NULL THEN 'shipping_address_city' END,
  CASE WHEN shipping_address_country IS NULL THEN 'shipping_address_country' END,
  CASE WHEN device_type IS NULL THEN 'device_type' END, CASE WHEN traffic_source IS NULL THEN 'traffic_source' END,
  CASE WHEN created_at IS NULL THEN 'created_at' END) AS null_columns
FROM raw_orders
WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL OR total_amount IS NULL
   OR discount_amount IS NULL OR shipping_cost IS NULL OR payment_method IS NULL OR shipping_address_city IS NULL
   OR shipping_address_country IS NULL OR device_type IS NULL OR traffic_source IS NULL OR created_at IS NULL
"""

ORDER_STATUS_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT order_id, created_at, status FROM raw_orders),
bad AS (SELECT order_id FROM s GROUP BY order_id, created_at HAVING count(*) > 1),
c AS (SELECT * FROM s WHERE order_id NOT IN (SELECT order_id FROM bad)),
t AS (SELECT order_id, status AS to_status,
             lag(status) OVER (PARTITION BY order_id ORDER BY created_at) AS from_status,
             lag(created_at) OVER (PARTITION BY order_id ORDER BY created_at) AS from_at, created_at,
             row_number() OVER (PARTITION BY order_id ORDER BY created_at) AS i
      FROM c)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       avg(CAST(created_at AS DATE) - CAST(from_at AS DATE)) AS avg_days
FROM t WHERE i > 1 AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2
"""


def _null_profile_sql() -> str:
    from ..sources.schemas import RAW_TABLES
    parts = []
    for name, schema in RAW_TABLES.items():
        for f in schema.fields:
            empty = (f"count(*) FILTER (WHERE {f.name} = '')" if isinstance(f.dataType, StringType)
                     else "CAST(0 AS BIGINT)")
            parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_rows, "
                         f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {f.name} IS NULL)) / count(*) "
                         f"ELSE 0 END AS null_share, {empty} AS empty_strings FROM {name}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()
