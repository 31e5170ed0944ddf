"""Net sales by order line: each order's net amount and discount split over its lines in whole cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import TOTAL, WHOLE, cents, int_div, net_amount
from .versions import completed


def _share(amount: Column, until: Column, own: Column, whole: Column) -> Column:
    """Cents of `amount` for a line with weight `own`, where the weights up to and with it sum to `until`.

    Both running totals are rounded down, so the lines add up to the amount
    and each gets its exact share, rounded to one of the two nearest cents.
    """
    def running(weight: Column) -> Column:
        product = (amount * weight).cast(WHOLE)
        return int_div(product - F.pmod(product, whole), whole)

    return ((running(until) - running(until - own)) / 100).cast(TOTAL)


def net_sales_lines(current: DataFrame, items: DataFrame) -> DataFrame:
    """Lines of completed orders with their parts of the order's discount and net amount.

    Parts follow total_price; a negative one counts as 0, and if all are 0 the
    lines share equally. Lines are taken in a fixed order, so the same input
    always gives the same rows.
    """
    order = Window.partitionBy("order_id").orderBy("product_id", "total_price", *[
        c for c in sorted(items.columns) if c not in ("order_id", "product_id", "total_price")])
    all_lines = Window.partitionBy("order_id")
    price = F.greatest(cents("total_price"), F.lit(0).cast(WHOLE))
    lines = items.withColumn("_price", price).withColumn(
        "_own", F.when(F.max("_price").over(all_lines) > 0, F.col("_price")).otherwise(F.lit(1).cast(WHOLE))).select(
        "order_id", "product_id", "category", "quantity", "total_price", "_own",
        F.sum("_own").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(WHOLE).alias("_until"),
        F.sum("_own").over(all_lines).cast(WHOLE).alias("_whole"))
    orders = completed(current).select(
        "order_id", "customer_id", "order_date", cents(net_amount()).alias("_net"),
        cents(F.coalesce("discount_amount", F.lit(0))).alias("_discount"))
    parts = [_share(F.col(c), F.col("_until"), F.col("_own"), F.col("_whole")) for c in ("_discount", "_net")]
    return orders.join(lines, "order_id").select(
        "order_id", "customer_id", "order_date", "product_id", "category", "quantity", "total_price",
        parts[0].alias("discount"), parts[1].alias("net_amount"))
