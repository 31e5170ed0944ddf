"""Order amount statistics per day and z-score anomalies.

Day statistics come from three exact sums per day: the count n, the sum S
and the sum of squares Q of amounts in cents. With them the population
variance is (nQ - S^2) / n^2 and an order x lies more than t deviations from
the mean exactly when (n x - S)^2 > t^2 (nQ - S^2). Comparing that in whole
numbers keeps an order sitting exactly on the threshold unflagged, and no
per-day window ever has to hold one day's orders in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, day, on_days
from ..functions.money import MONEY, WHOLE, cents
from .versions import CURRENT_ORDERS_CTE, completed, with_ctes

DEFAULT_AS_OF = dt.date(2026, 1, 2)


def _day_moments(orders: DataFrame) -> DataFrame:
    x = cents("total_amount")
    return orders.groupBy(day("order_date").alias("date")).agg(
        F.count("*").alias("n"), F.sum(x).cast(WHOLE).alias("s"), F.sum(x * x).cast(WHOLE).alias("q"),
        F.min(x).alias("xmin"), F.max(x).alias("xmax"))


def _spread(n, s, q):
    """n^2 * variance in cents^2 = nQ - S^2 (exact)."""
    return (n.cast(WHOLE) * q - s * s).cast(WHOLE)


def daily_amount_stats(current: DataFrame) -> DataFrame:
    """Orders, mean and population deviation of gross amount, and the day's largest |z|."""
    m = _day_moments(completed(current).select("order_date", "total_amount"))
    n, s, q = F.col("n"), F.col("s"), F.col("q")
    spread = _spread(n, s, q)
    std = F.sqrt(spread.cast("double")) / n / 100
    far = F.greatest(n.cast(WHOLE) * F.col("xmax") - s, s - n.cast(WHOLE) * F.col("xmin"))
    max_z = F.when(spread > 0, far.cast("double") / F.sqrt(spread.cast("double"))).otherwise(F.lit(0.0))
    return m.select("date", n.cast("bigint").alias("orders"),
                    (s.cast("double") / n / 100).alias("mean_amount"),
                    std.alias("stddev_amount"), max_z.alias("max_abs_z"))


def orders_near(raw_orders: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """All versions of the orders that any version dates to the `days` days before `as_of`.

    The current version of an order can only lie in the window if one of its
    rows does, so the rest of the history need not be shuffled.
    """
    as_of = as_date(as_of)
    near = raw_orders.where(on_days("order_date", as_of - dt.timedelta(days=days), as_of)).select("order_id").distinct()
    return raw_orders.join(near, "order_id", "left_semi")


def order_anomalies(current: DataFrame, as_of=DEFAULT_AS_OF, threshold: float = 3.0, days: int = 1) -> DataFrame:
    """Completed orders more than `threshold` deviations from their own day's mean.

    Looks at the `days` calendar days before `as_of` (as_of excluded). The
    day-statistics table has at most `days` rows, which bounds the broadcast.
    """
    as_of = as_date(as_of)
    first = as_of - dt.timedelta(days=days)
    window = (completed(current).where(on_days("order_date", first, as_of))
              .select("order_id", "order_date", "total_amount"))
    stats = _day_moments(window).select("date", "n", "s", "q")
    joined = window.join(F.broadcast(stats), day("order_date") == F.col("date"), "inner")
    n, s, q = F.col("n"), F.col("s"), F.col("q")
    spread = _spread(n, s, q)
    dev = n.cast(WHOLE) * cents("total_amount") - s
    t2 = F.lit(repr(float(threshold) ** 2)).cast("decimal(38,10)")
    flagged = joined.where((spread > 0) & (dev * dev > spread * t2))
    mean = ((F.call_function("div", s, n.cast(WHOLE))).cast(WHOLE) / 100).cast(MONEY)
    std = F.sqrt(spread.cast("double")) / n / 100
    z = dev.cast("double") / F.sqrt(spread.cast("double"))
    return flagged.select("order_id", "order_date", "total_amount", mean.alias("avg_amount_for_day"),
                          std.alias("stddev_amount_for_day"), z.alias("z_score"))


# Reference SQL (DuckDB).
_MOMENTS_CTE = """
_x AS (SELECT *, CAST(total_amount * 100 AS HUGEINT) AS x FROM completed_orders),
_m AS (SELECT CAST(order_date AS DATE) AS date, count(*) AS n, sum(x) AS s, sum(x * x) AS q,
              min(x) AS xmin, max(x) AS xmax FROM _x GROUP BY 1)
"""

DAILY_AMOUNT_STATS_SQL = with_ctes(CURRENT_ORDERS_CTE, _MOMENTS_CTE, body="""
SELECT date, n AS orders, CAST(s AS DOUBLE) / n / 100 AS mean_amount,
       sqrt(CAST(n * q - s * s AS DOUBLE)) / n / 100 AS stddev_amount,
       CASE WHEN n * q - s * s > 0
            THEN CAST(greatest(n * xmax - s, s - n * xmin) AS DOUBLE) / sqrt(CAST(n * q - s * s AS DOUBLE))
            ELSE 0 END AS max_abs_z
FROM _m""")

ORDER_ANOMALIES_SQL = with_ctes(CURRENT_ORDERS_CTE, _MOMENTS_CTE, body="""
SELECT o.order_id, o.order_date, o.total_amount,
       CAST(m.s // m.n / 100 AS DECIMAL(10,2)) AS avg_amount_for_day,
       sqrt(CAST(m.n * m.q - m.s * m.s AS DOUBLE)) / m.n / 100 AS stddev_amount_for_day,
       CAST(m.n * o.x - m.s AS DOUBLE) / sqrt(CAST(m.n * m.q - m.s * m.s AS DOUBLE)) AS z_score
FROM _x o JOIN _m m ON CAST(o.order_date AS DATE) = m.date
WHERE m.date = DATE '2026-01-01' AND m.n * m.q - m.s * m.s > 0
  AND (m.n * o.x - m.s) * (m.n * o.x - m.s) > 9 * (m.n * m.q - m.s * m.s)""")
