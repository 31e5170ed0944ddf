"""Product marts: sales, ABC revenue classes, XYZ demand stability.

Lines are first summed per (order, product) and only then joined to the
completed orders, so the join carries one row per order-product instead of
every line. Each order has one month, so the per-(product, month) aggregate
rolls up exactly to per-product totals (including distinct orders): one
shuffle feeds both the revenue and the stability branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import day, month_start
from ..functions.money import TOTAL, money_total, safe_ratio
from ..functions.rules import cv_class, share_class
from ..session import stored
from .versions import CURRENT_ORDERS_CTE, CURRENT_PRODUCTS_CTE, completed, with_ctes

ABC_CUTOFFS = (0.80, 0.95)
XYZ_CUTOFFS = (0.25, 0.50)


def sold_lines(current: DataFrame, items: DataFrame) -> DataFrame:
    """(order_id, product_id, units, revenue, name, category, order_date) for completed current orders."""
    orders = completed(current).select("order_id", "order_date")
    return items.join(orders, "order_id").groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"),
        F.min("product_name").alias("product_name"), F.min("category").alias("category"),
        F.min("order_date").alias("order_date"))


def monthly_product_sales(current: DataFrame, items: DataFrame) -> DataFrame:
    """Units, line revenue and orders per product and calendar month."""
    return _monthly(current, items).select("product_id", "month", "units", "revenue", "orders")


def _monthly(current: DataFrame, items: DataFrame) -> DataFrame:
    return sold_lines(current, items).groupBy("product_id", month_start("order_date").alias("month")).agg(
        F.sum("units").cast("bigint").alias("units"), money_total("revenue").alias("revenue"),
        F.count("*").alias("orders"),
        F.min("product_name").alias("product_name"), F.min("category").alias("category"))


def product_sales(monthly: DataFrame) -> DataFrame:
    """Per-product totals plus the moments of monthly units the XYZ class needs."""
    return monthly.groupBy("product_id").agg(
        F.min("product_name").alias("product_name"), F.min("category").alias("category"),
        F.sum("units").cast("bigint").alias("total_sold_quantity"),
        money_total("revenue").alias("total_revenue"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.count("*").alias("_n"),
        F.sum(F.col("units").cast("decimal(38,0)")).alias("_s"),
        F.sum(F.col("units").cast("decimal(38,0)") * F.col("units").cast("decimal(38,0)")).alias("_q"))


def value_bucket(value: F.Column, per_doubling: int = 4) -> F.Column:
    """A monotone bucket of a value on a signed log scale (equal values share a bucket).

    Needs no pass over the data, and the number of buckets is bounded: about
    `per_doubling` per power of two of the value's magnitude, so under 700
    for any decimal(18,2) amount.
    """
    v = value.cast("double")
    mag = F.floor(F.log2(F.abs(v) + 1) * per_doubling)
    return (F.signum(v) * mag).cast("int")


def descending_cumulative(df: DataFrame, value: str, out: str = "cum",
                          partition_by: Sequence[str] = ()) -> DataFrame:
    """Adds `out` = sum of `value` over rows whose value is >= this row's (ties share).

    With `partition_by` the sum runs within each partition. Without it, a
    single global window would pull every row into one task, so the sum is
    done in two phases: rows are bucketed by a monotone function of the value
    (so ties share a bucket), the RANGE window runs within each bucket in
    parallel, and each bucket adds the total of all higher buckets, taken
    from a table of bucket totals whose size the bucket function bounds, so
    it is safe to broadcast. The result is exact for any monotone bucketing.
    """
    if partition_by:
        w = (Window.partitionBy(*partition_by).orderBy(F.col(value).desc())
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumn(out, F.sum(value).over(w))
    staged = df.withColumn("_bucket", value_bucket(F.col(value)))
    totals = staged.groupBy("_bucket").agg(F.sum(value).alias("_bt"))
    higher = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bt").over(higher), F.lit(0)).alias("_offset"))
    w = (Window.partitionBy("_bucket").orderBy(F.col(value).desc())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    inner = staged.withColumn("_within", F.sum(value).over(w))
    return (inner.join(F.broadcast(offsets), "_bucket", "inner")
            .withColumn(out, F.col("_within") + F.col("_offset"))
            .drop("_bucket", "_within", "_offset"))


def abc_classify(df: DataFrame, value: str = "total_revenue", cutoffs: Sequence[float] = ABC_CUTOFFS,
                 partition_by: Sequence[str] = (), out: str = "abc_category") -> DataFrame:
    """Pareto class from the cumulative share of `value`, best seller first."""
    cum = descending_cumulative(df, value, "_cum", partition_by)
    if partition_by:
        total = F.sum(value).over(Window.partitionBy(*partition_by))
        cum = cum.withColumn("_total", total)
    else:
        grand = df.agg(F.sum(value).alias("_total"))
        cum = cum.crossJoin(F.broadcast(grand))
    return cum.withColumn(out, share_class(F.col("_cum"), F.col("_total"), cutoffs)).drop("_cum", "_total")


def xyz_classify(df: DataFrame, cutoffs: Sequence[float] = XYZ_CUTOFFS, out: str = "xyz_category") -> DataFrame:
    """Demand-stability class from the exact CV of monthly units (`_n`, `_s`, `_q` moments)."""
    return df.withColumn(out, cv_class(F.col("_n"), F.col("_s"), F.col("_q"), cutoffs))


def product_performance(current: DataFrame, items: DataFrame, abc_cutoffs=ABC_CUTOFFS,
                        xyz_cutoffs=XYZ_CUTOFFS) -> DataFrame:
    """The product performance mart rows (without the run stamp).

    The totals per product are stored first: the classes read them three times, the order lines are read once.
    """
    p = stored(product_sales(_monthly(current, items)))
    p = xyz_classify(abc_classify(p, "total_revenue", abc_cutoffs), xyz_cutoffs)
    return p.select("product_id", "product_name", "category", "total_sold_quantity", "total_revenue",
                    "total_orders", F.lit(0.0).alias("avg_rating"), F.lit(0.0).alias("return_rate"),
                    "abc_category", "xyz_category")


def abc_xyz_matrix(performance: DataFrame) -> DataFrame:
    """Product count, revenue and revenue share per (ABC, XYZ) class pair."""
    g = performance.groupBy("abc_category", "xyz_category").agg(
        F.count("*").alias("product_count"), money_total("total_revenue").alias("total_revenue"))
    everything = F.sum("total_revenue").over(Window.partitionBy())
    return g.withColumn("revenue_share", safe_ratio(F.col("total_revenue"), everything))


def abc_by_category(current: DataFrame, items: DataFrame, cutoffs=ABC_CUTOFFS) -> DataFrame:
    """ABC class of each product within each line category."""
    lines = items.select("order_id", "category", "product_id", "total_price")
    orders = completed(current).select("order_id")
    rev = (lines.join(orders, "order_id", "left_semi")
           .groupBy("category", "product_id").agg(money_total("total_price").alias("revenue")))
    return abc_classify(rev, "revenue", cutoffs, partition_by=["category"]).select(
        "category", "product_id", "revenue", "abc_category")


def _line_rollup(current: DataFrame, items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lines of completed current orders summed by order and `keys`, on the exchange of the join."""
    orders = completed(current).select("order_id")
    return items.join(orders, "order_id", "left_semi").groupBy("order_id", *keys).agg(
        F.sum("quantity").alias("units"), F.sum("total_price").alias("rev"))


def top_products_per_category(current: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products by line revenue within each line category."""
    g = _line_rollup(current, items, ["category", "product_id"]).groupBy("category", "product_id").agg(
        money_total("rev").alias("revenue"), F.sum("units").cast("bigint").alias("units"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("category", "rank", "product_id", "revenue", "units")


def brand_share(current: DataFrame, items: DataFrame) -> DataFrame:
    """Each brand's share of line revenue within each line category."""
    g = _line_rollup(current, items, ["category", "brand"]).groupBy("category", "brand").agg(
        money_total("rev").alias("revenue"), F.sum("units").cast("bigint").alias("units"))
    cat_total = F.sum("revenue").over(Window.partitionBy("category"))
    return g.withColumn("share", safe_ratio(F.col("revenue"), cat_total))


def _product_rollup(current: DataFrame, items: DataFrame) -> DataFrame:
    lines = sold_lines(current, items)
    return lines.groupBy("product_id").agg(
        F.sum("units").cast("bigint").alias("units"), money_total("revenue").alias("revenue"),
        F.count("*").alias("orders"), F.max(day("order_date")).alias("last_sold"))


def product_margin(current: DataFrame, items: DataFrame, products_current: DataFrame) -> DataFrame:
    """Line revenue less units times the current catalogue unit cost, per product."""
    p = _product_rollup(current, items)
    cost = products_current.select("product_id", "unit_cost")
    j = p.join(cost, "product_id", "left")
    c = (F.col("units").cast("decimal(38,0)") * F.col("unit_cost")).cast(TOTAL)
    margin = (F.col("revenue") - c).cast(TOTAL)
    rate = F.when(F.col("revenue") != 0, margin.cast("double") / F.col("revenue").cast("double"))
    return j.select("product_id", "units", "revenue", "unit_cost", c.alias("cost"), margin.alias("margin"),
                    F.when(F.col("unit_cost").isNotNull(), rate).alias("margin_rate"))


def inactive_product_sales(current: DataFrame, items: DataFrame, products_current: DataFrame) -> DataFrame:
    """Sales of products that the current catalogue marks inactive."""
    inactive = products_current.where(~F.col("is_active")).select("product_id")
    return _product_rollup(current, items).join(inactive, "product_id", "left_semi").select(
        "product_id", "units", "revenue", "orders", "last_sold")


def catalog_price_deviation(current: DataFrame, items: DataFrame, products_current: DataFrame) -> DataFrame:
    """Prices paid on lines against each product's current list price.

    Lines are counted per product and price before the join, so a best seller is a few rows there.
    """
    paid = items.select("order_id", "product_id", "unit_price").join(
        completed(current).select("order_id"), "order_id", "left_semi").groupBy("product_id", "unit_price").agg(
        F.count("*").alias("n"))
    prices = products_current.select("product_id", F.col("unit_price").alias("list_price"))
    n = F.col("n")
    g = paid.join(prices, "product_id").groupBy("product_id", "list_price").agg(
        F.sum(n).alias("lines"),
        F.sum(F.when(F.col("unit_price") < F.col("list_price"), n).otherwise(0)).alias("below_list"),
        F.sum(F.when(F.col("unit_price") > F.col("list_price"), n).otherwise(0)).alias("above_list"),
        F.sum(F.col("unit_price") * n).alias("_paid"))
    avg_paid = F.col("_paid").cast("double") / F.col("lines")
    rate = F.when(F.col("list_price") != 0, 1 - avg_paid / F.col("list_price").cast("double"))
    return g.select("product_id", "list_price", "lines", "below_list", "above_list",
                    avg_paid.alias("avg_paid"), rate.alias("avg_discount_rate"))


# Reference SQL (DuckDB).
_SOLD_LINES_CTE = """
_lines AS (SELECT i.*, o.order_date FROM raw_order_items i JOIN completed_orders o ON i.order_id = o.order_id)
"""

MONTHLY_PRODUCT_SALES_SQL = with_ctes(CURRENT_ORDERS_CTE, _SOLD_LINES_CTE, body="""
SELECT product_id, date_trunc('month', order_date)::DATE AS month, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM _lines GROUP BY 1, 2""")

PRODUCT_PERFORMANCE_CTE = """
_p AS (SELECT product_id, min(product_name COLLATE "C") AS product_name, min(category COLLATE "C") AS category,
              CAST(sum(quantity) AS BIGINT) AS total_sold_quantity,
              CAST(sum(total_price) AS DECIMAL(18,2)) AS total_revenue, count(DISTINCT order_id) AS total_orders
       FROM _lines GROUP BY 1),
_abc AS (SELECT product_id, sum(total_revenue) OVER (ORDER BY total_revenue DESC
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                sum(total_revenue) OVER () AS total FROM _p),
_mu AS (SELECT product_id, date_trunc('month', order_date) AS m, sum(quantity) AS u FROM _lines GROUP BY 1, 2),
_xyz AS (SELECT product_id, CAST(count(*) AS HUGEINT) AS n, CAST(sum(u) AS HUGEINT) AS s,
                CAST(sum(u * u) AS HUGEINT) AS q FROM _mu GROUP BY 1),
product_performance AS (
  SELECT p.*, 0.0::DOUBLE AS avg_rating, 0.0::DOUBLE AS return_rate,
         CASE WHEN a.cum * 100 <= a.total * 80 THEN 'A' WHEN a.cum * 100 <= a.total * 95 THEN 'B' ELSE 'C' END AS abc_category,
         CASE WHEN x.s <= 0 THEN 'X' WHEN 16 * (x.n * x.q - x.s * x.s) <= x.s * x.s THEN 'X'
              WHEN 4 * (x.n * x.q - x.s * x.s) <= x.s * x.s THEN 'Y' ELSE 'Z' END AS xyz_category
  FROM _p p JOIN _abc a USING (product_id) JOIN _xyz x USING (product_id))
"""

PRODUCT_PERFORMANCE_SQL = with_ctes(CURRENT_ORDERS_CTE, _SOLD_LINES_CTE, PRODUCT_PERFORMANCE_CTE,
                                    body="SELECT * FROM product_performance")

ABC_XYZ_MATRIX_SQL = with_ctes(CURRENT_ORDERS_CTE, _SOLD_LINES_CTE, PRODUCT_PERFORMANCE_CTE, body="""
SELECT abc_category, xyz_category, count(*) AS product_count,
       CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       CASE WHEN sum(sum(total_revenue)) OVER () > 0
            THEN CAST(sum(total_revenue) AS DOUBLE) / CAST(sum(sum(total_revenue)) OVER () AS DOUBLE) ELSE 0 END AS revenue_share
FROM product_performance GROUP BY 1, 2""")

ABC_BY_CATEGORY_SQL = with_ctes(CURRENT_ORDERS_CTE, _SOLD_LINES_CTE, """
_r AS (SELECT category, product_id, CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue FROM _lines GROUP BY 1, 2)""",
                                body="""
SELECT category, product_id, revenue,
       CASE WHEN cum * 100 <= total * 80 THEN 'A' WHEN cum * 100 <= total * 95 THEN 'B' ELSE 'C' END AS abc_category
FROM (SELECT *, sum(revenue) OVER (PARTITION BY category ORDER BY revenue DESC
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(revenue) OVER (PARTITION BY category) AS total FROM _r)""")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_ctes(CURRENT_ORDERS_CTE, _SOLD_LINES_CTE, body="""
SELECT category, rank, product_id, revenue, units FROM (
  SELECT category, product_id, CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS units,
         CAST(row_number() OVER (PARTITION BY category ORDER BY sum(total_price) DESC, product_id COLLATE "C")
              AS INTEGER) AS rank
  FROM _lines GROUP BY 1, 2) WHERE rank <= 10""")

BRAND_SHARE_SQL = with_ctes(CURRENT_ORDERS_CTE, _SOLD_LINES_CTE, body="""
SELECT category, brand, CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       CASE WHEN sum(sum(total_price)) OVER (PARTITION BY category) > 0
            THEN CAST(sum(total_price) AS DOUBLE) / CAST(sum(sum(total_price)) OVER (PARTITION BY category) AS DOUBLE)
            ELSE 0 END AS share
FROM _lines GROUP BY 1, 2""")

PRODUCT_MARGIN_SQL = with_ctes(CURRENT_ORDERS_CTE, _SOLD_LINES_CTE, CURRENT_PRODUCTS_CTE, body="""
SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.total_price) AS DECIMAL(18,2)) AS revenue,
       any_value(p.unit_cost) AS unit_cost,
       CAST(sum(l.quantity) * any_value(p.unit_cost) AS DECIMAL(18,2)) AS cost,
       CAST(sum(l.total_price) - sum(l.quantity) * any_value(p.unit_cost) AS DECIMAL(18,2)) AS margin,
       CASE WHEN sum(l.total_price) <> 0 THEN
         CAST(sum(l.total_price) - sum(l.quantity) * any_value(p.unit_cost) AS DOUBLE) / CAST(sum(l.total_price) AS DOUBLE)
       END AS margin_rate
FROM _lines l LEFT JOIN current_products p ON l.product_id = p.product_id GROUP BY l.product_id""")

INACTIVE_PRODUCT_SALES_SQL = with_ctes(CURRENT_ORDERS_CTE, _SOLD_LINES_CTE, CURRENT_PRODUCTS_CTE, body="""
SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.total_price) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT l.order_id) AS orders, max(CAST(l.order_date AS DATE)) AS last_sold
FROM _lines l JOIN current_products p ON l.product_id = p.product_id
WHERE NOT p.is_active GROUP BY l.product_id""")

CATALOG_PRICE_DEVIATION_SQL = with_ctes(CURRENT_ORDERS_CTE, _SOLD_LINES_CTE, CURRENT_PRODUCTS_CTE, body="""
SELECT l.product_id, p.unit_price AS list_price, count(*) AS lines,
       count(*) FILTER (WHERE l.unit_price < p.unit_price) AS below_list,
       count(*) FILTER (WHERE l.unit_price > p.unit_price) AS above_list,
       CAST(sum(l.unit_price) AS DOUBLE) / count(*) AS avg_paid,
       CASE WHEN p.unit_price <> 0 THEN 1 - (CAST(sum(l.unit_price) AS DOUBLE) / count(*)) / CAST(p.unit_price AS DOUBLE) END
         AS avg_discount_rate
FROM _lines l JOIN current_products p ON l.product_id = p.product_id GROUP BY l.product_id, p.unit_price""")
