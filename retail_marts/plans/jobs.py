"""Runnable jobs: one function per mart or report, taking (spark, source_dir).

`source_dir` holds the landed raw files (`raw_orders.parquet`, ...). Each job
scans what it needs with the declared schema and returns a lazy DataFrame;
jobs that maintain a stored table also write it below the shared root named
by `spark.checkpoint.dir` and return the stored rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import (anomalies, cohorts, customer_value, customers, identities, line_facts, net_lines, products, quality,
                         reorder, restatement, revenue_drivers, sales)
from ..operators import key_repair as repair
from ..operators.versions import current_customers as _current_customers
from ..operators.versions import current_orders as _current_orders
from ..operators.versions import current_products as _current_products
from ..operators.versions import customer_history as _customer_history
from ..session import stored
from ..sources import warehouse
from ..sources.loads import default_root
from ..sources.raw import raw_customers, raw_order_items, raw_orders, raw_products, read_raw
from ..sources.schemas import CUSTOMER_HISTORY, NET_SALES_LINES, RAW_TABLES, SALES_LINE_FACTS

AS_OF = dt.date(2026, 1, 2)


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _current_orders(raw_orders(spark, source_dir))


def _items(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_order_items(spark, source_dir)


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _current_customers(raw_customers(spark, source_dir))


def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _current_products(raw_products(spark, source_dir))


def run_stamp() -> dt.datetime:
    """The run time, whole seconds, no zone (matches the timestamp_ntz columns)."""
    return dt.datetime.now().replace(microsecond=0)


def _stamped(df: DataFrame, column: str, stamp: dt.datetime | None = None) -> DataFrame:
    return df.withColumn(column, F.lit(stamp or run_stamp()).cast("timestamp_ntz"))


# --- current versions -------------------------------------------------------

def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _orders(spark, source_dir)


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _customers(spark, source_dir)


def current_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _products(spark, source_dir)


def _replaced(rows: DataFrame, source_dir: str, root: str | None, name: str, schema: StructType) -> DataFrame:
    """Stores the rows as the whole of table `name` and returns the stored table."""
    spark = rows.sparkSession
    root = root or default_root(spark, source_dir)
    warehouse.replace(rows, root, name, schema)
    return warehouse.read_table(spark, root, name, schema)


def customer_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store every customer version with the time it was in force."""
    return _replaced(_customer_history(raw_customers(spark, source_dir)), source_dir, root, "customer_history",
                     CUSTOMER_HISTORY)


def sales_line_facts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store each sold line with the customer record and catalogue entry in force when it was ordered."""
    facts = line_facts.sales_line_facts(_orders(spark, source_dir), _items(spark, source_dir),
                                        raw_customers(spark, source_dir), raw_products(spark, source_dir))
    return _replaced(facts, source_dir, root, "sales_line_facts", SALES_LINE_FACTS)


# --- sales ------------------------------------------------------------------

def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.daily_sales(_orders(spark, source_dir), _items(spark, source_dir))


def last_n_days(spark: SparkSession, source_dir: str, n: int = 30) -> DataFrame:
    return sales.last_n_days(daily_sales(spark, source_dir), n)


def category_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.category_daily_sales(_orders(spark, source_dir), _items(spark, source_dir))


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.executive_summary(daily_sales(spark, source_dir))


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_revenue_growth(daily_sales(spark, source_dir))


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.rolling_7day_revenue(daily_sales(spark, source_dir))


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.weekday_profile(daily_sales(spark, source_dir))


def sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return restatement.sales_restatement(raw_orders(spark, source_dir))


# --- customers --------------------------------------------------------------

def customer_360(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    return customers.customer_360(_orders(spark, source_dir), as_of)


def favorite_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.favorite_category(_orders(spark, source_dir), _items(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    return customers.top_customers(_orders(spark, source_dir), k)


def segment_summary(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    return customers.segment_summary(customer_360(spark, source_dir, as_of))


def segment_migration(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    return customers.segment_migration(_orders(spark, source_dir), as_of)


def segment_by_country(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    return customers.segment_by_country(customer_360(spark, source_dir, as_of), _customers(spark, source_dir))


def premium_vs_standard(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.premium_vs_standard(_orders(spark, source_dir), _customers(spark, source_dir))


def stated_vs_computed_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.stated_vs_computed_ltv(_orders(spark, source_dir), _customers(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(_orders(spark, source_dir))


def interpurchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.interpurchase_gaps(_orders(spark, source_dir))


def new_vs_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.new_vs_returning_daily(_orders(spark, source_dir))


def age_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.age_band_revenue(_orders(spark, source_dir), _customers(spark, source_dir))


def channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.channel_performance(_orders(spark, source_dir))


def country_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.country_mismatch(_orders(spark, source_dir), _customers(spark, source_dir))


# --- products ---------------------------------------------------------------

def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_performance(_orders(spark, source_dir), _items(spark, source_dir))


def monthly_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.monthly_product_sales(_orders(spark, source_dir), _items(spark, source_dir))


def abc_xyz_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.abc_xyz_matrix(product_performance(spark, source_dir))


def abc_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.abc_by_category(_orders(spark, source_dir), _items(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return products.top_products_per_category(_orders(spark, source_dir), _items(spark, source_dir), k)


def brand_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.brand_share(_orders(spark, source_dir), _items(spark, source_dir))


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_margin(_orders(spark, source_dir), _items(spark, source_dir),
                                   _products(spark, source_dir))


def inactive_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.inactive_product_sales(_orders(spark, source_dir), _items(spark, source_dir),
                                           _products(spark, source_dir))


def catalog_price_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.catalog_price_deviation(_orders(spark, source_dir), _items(spark, source_dir),
                                            _products(spark, source_dir))


# --- cohorts and anomalies --------------------------------------------------

def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_orders(spark, source_dir))


def cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_revenue(_orders(spark, source_dir))


def cohort_retention_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_retention_by_channel(_orders(spark, source_dir))


def category_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.category_cohort_retention(_orders(spark, source_dir), _items(spark, source_dir))


def retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.retention_matrix(cohort_retention(spark, source_dir))


def daily_amount_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.daily_amount_stats(_orders(spark, source_dir))


def order_anomalies(spark: SparkSession, source_dir: str, as_of=AS_OF, threshold: float = 3.0,
                    days: int = 1) -> DataFrame:
    near = anomalies.orders_near(raw_orders(spark, source_dir), as_of, days)
    return anomalies.order_anomalies(_current_orders(near), as_of, threshold, days)


# --- forecasts --------------------------------------------------------------

def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well both forecast models would have predicted the days after each past month end."""
    from ..operators import forecast
    return forecast.forecast_backtest(stored(daily_sales(spark, source_dir).select("date", "total_revenue")))


def demand_forecast_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day net revenue forecast from a straight line plus weekday offsets."""
    from ..operators import forecast
    daily = stored(daily_sales(spark, source_dir).select("date", "total_revenue"))
    return _stamped(forecast.demand_forecast(daily, (), model="linear_weekly"), "created_at")


def revenue_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total net revenue of the next 1 to 30 days, with an 80% interval for each total."""
    from ..operators import forecast
    return forecast.revenue_outlook(stored(daily_sales(spark, source_dir).select("date", "total_revenue")))


# --- checks and operational reports ----------------------------------------

def key_format_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_format_check(raw_orders(spark, source_dir), _items(spark, source_dir),
                                    raw_customers(spark, source_dir), raw_products(spark, source_dir))


def order_totals_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_totals_check(_orders(spark, source_dir), _items(spark, source_dir))


def orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_lines(raw_orders(spark, source_dir), _orders(spark, source_dir), _items(spark, source_dir))


def line_price_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.line_price_check(_items(spark, source_dir))


def duplicate_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_order_report(raw_orders(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_arrival_report(raw_orders(spark, source_dir))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_profile({
        "raw_orders": raw_orders(spark, source_dir), "raw_order_items": _items(spark, source_dir),
        "raw_customers": raw_customers(spark, source_dir), "raw_products": raw_products(spark, source_dir)})


def order_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_status_changes(raw_orders(spark, source_dir))


def status_mix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.status_mix_daily(_orders(spark, source_dir))


def cancellation_rate_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cancellation_rate_by_payment(_orders(spark, source_dir))


def discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.discount_impact(_orders(spark, source_dir))


def shipping_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.shipping_by_country(_orders(spark, source_dir))


def hourly_order_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.hourly_order_profile(_orders(spark, source_dir))


def order_calendar(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    return quality.order_calendar(_orders(spark, source_dir), as_of)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.basket_size_distribution(_orders(spark, source_dir), _items(spark, source_dir))


# --- baskets, approximate answers, per-series forecasts, churn -------------

def product_pairs(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    from ..operators import baskets
    return baskets.product_pairs(_orders(spark, source_dir), _items(spark, source_dir), min_orders)


def product_recommendations(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The products each buyer is most likely to want next, among active ones they have not bought."""
    from ..operators import recommend
    return recommend.recommend_products(_orders(spark, source_dir), _items(spark, source_dir),
                                        _products(spark, source_dir), top)


def frequent_itemsets(spark: SparkSession, source_dir: str, min_support: float = 0.002) -> DataFrame:
    from ..operators import baskets
    return baskets.frequent_itemsets(_orders(spark, source_dir), _items(spark, source_dir), min_support)


def approx_daily_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators import approx
    return approx.approx_daily_customers(_orders(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators import approx
    return approx.approx_order_value_quantiles(_orders(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    from ..operators import approx
    return approx.approx_top_products(_orders(spark, source_dir), _items(spark, source_dir), k)


def demand_forecast_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day gross line revenue forecast for every line category, one seasonal model each."""
    from ..operators import forecast
    daily = category_daily_sales(spark, source_dir)
    return forecast.demand_forecast(daily, ["category"], model="seasonal", value="revenue")


def country_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """(country, date, revenue) of completed current orders with at least one line."""
    return country_daily(_orders(spark, source_dir), _items(spark, source_dir))


def country_daily(current: DataFrame, items: DataFrame) -> DataFrame:
    from ..functions.dates import day
    from ..functions.money import net_amount
    from ..operators.versions import completed
    o = completed(current).select("order_id", F.col("shipping_address_country").alias("country"),
                                  day("order_date").alias("date"), net_amount().alias("net"))
    o = o.join(items.select("order_id"), "order_id", "left_semi")
    return o.groupBy("country", "date").agg(F.sum("net").cast("double").alias("revenue"))


def demand_forecast_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day net revenue forecast per shipping country with the line-plus-weekday model."""
    from ..operators import forecast
    return forecast.demand_forecast(stored(country_daily_revenue(spark, source_dir)), ["country"],
                                    model="linear_weekly", value="revenue")


def churn_probability(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    from ..operators import churn
    return churn.churn_probability(_orders(spark, source_dir), raw_customers(spark, source_dir), as_of)


def net_sales_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the net sales table, in which the lines of an order add up to its net amount, and return it."""
    rows = net_lines.net_sales_lines(_orders(spark, source_dir), _items(spark, source_dir))
    return _replaced(rows, source_dir, root, "net_sales_lines", NET_SALES_LINES)


def key_repair(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the four raw tables with repaired keys below `repaired`, and return what became of each bad key."""
    root = os.path.join(root or default_root(spark, source_dir), "repaired")
    tables = {name: read_raw(spark, source_dir, name) for name in RAW_TABLES}
    repairs = stored(repair.key_repairs(tables))
    for name, rows in tables.items():
        warehouse.replace(repair.with_repaired_keys(rows, name, repairs), root, f"{name}.parquet", rows.schema)
    return repairs


# --- persons, stock and outlook per customer --------------------------------

def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that belong to the same person, so that buyers are not counted twice."""
    return identities.customer_identities(raw_customers(spark, source_dir))


def customer_value_forecast(spark: SparkSession, source_dir: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """What each customer is likely to spend in the `days` days after `as_of`."""
    return customer_value.customer_value_forecast(_orders(spark, source_dir), as_of, days)


def reorder_points(spark: SparkSession, source_dir: str, lead_days: int = 14, service_level: float = 0.95) -> DataFrame:
    """The stock level at which to reorder each active product."""
    return reorder.reorder_points(_orders(spark, source_dir), _items(spark, source_dir), _products(spark, source_dir),
                                  lead_days, service_level)


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's change in product revenue by volume, price, and new and lost products."""
    return revenue_drivers.revenue_change_drivers(monthly_product_sales(spark, source_dir))
