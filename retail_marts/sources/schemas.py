"""Typed schemas of the warehouse tables.

The four raw tables are what the daily loader lands; the seven mart tables
are what the refresh writes. Totals are decimal(18,2) so they do not overflow
at ten digits; per-unit money stays decimal(10,2).
"""

from __future__ import annotations

import re

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

_SIMPLE = {"string": StringType(), "timestamp_ntz": TimestampNTZType(), "bigint": LongType(),
           "int": IntegerType(), "date": DateType(), "boolean": BooleanType(), "double": DoubleType()}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[name]


def _schema(columns: str) -> StructType:
    """Schema from a 'name type, name type' list (all fields nullable: Parquet does not enforce it)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, typ = part.split()
        fields.append(StructField(name, _type(typ), True))
    return StructType(fields)


RAW_ORDERS = _schema(
    "order_id string, customer_id string, order_date timestamp_ntz, status string, "
    "total_amount decimal(10,2), discount_amount decimal(10,2), shipping_cost decimal(10,2), "
    "payment_method string, shipping_address_city string, shipping_address_country string, "
    "device_type string, traffic_source string, created_at timestamp_ntz")

RAW_ORDER_ITEMS = _schema(
    "order_id string, product_id string, product_name string, category string, subcategory string, "
    "brand string, quantity bigint, unit_price decimal(10,2), total_price decimal(10,2), "
    "created_at timestamp_ntz")

RAW_CUSTOMERS = _schema(
    "customer_id string, email string, first_name string, last_name string, gender string, age int, "
    "city string, country string, registration_date date, customer_lifetime_value decimal(10,2), "
    "preferred_category string, is_premium boolean, created_at timestamp_ntz")

RAW_PRODUCTS = _schema(
    "product_id string, product_name string, category string, subcategory string, brand string, "
    "supplier string, unit_cost decimal(10,2), unit_price decimal(10,2), weight_kg decimal(5,2), "
    "is_active boolean, launch_date date, created_at timestamp_ntz")

STG_DAILY_SALES = _schema(
    "date date, total_orders bigint, total_revenue decimal(18,2), total_customers bigint, "
    "avg_order_value decimal(10,2), total_items_sold bigint, updated_at timestamp_ntz")

DWH_CUSTOMER_360 = _schema(
    "customer_id string, first_order_date date, last_order_date date, days_since_last_order bigint, "
    "total_orders bigint, total_spent decimal(18,2), avg_order_value decimal(10,2), "
    "favorite_category string, customer_segment string, rfm_score string, churn_probability double, "
    "updated_at timestamp_ntz")

DWH_PRODUCT_PERFORMANCE = _schema(
    "product_id string, product_name string, category string, total_sold_quantity bigint, "
    "total_revenue decimal(18,2), total_orders bigint, avg_rating double, return_rate double, "
    "abc_category string, xyz_category string, updated_at timestamp_ntz")

COHORT_RETENTION = _schema(
    "cohort_month date, month_number int, customers_count bigint, retention_rate double, "
    "avg_revenue_per_user decimal(10,2), updated_at timestamp_ntz")

REALTIME_METRICS = _schema(
    "timestamp timestamp_ntz, metric_name string, metric_value double, dimension string")

DWH_DEMAND_FORECAST = _schema(
    "forecast_date date, predicted_revenue double, predicted_revenue_lower double, "
    "predicted_revenue_upper double, created_at timestamp_ntz")

DWH_ORDER_ANOMALIES = _schema(
    "order_id string, order_date timestamp_ntz, total_amount decimal(10,2), "
    "avg_amount_for_day decimal(10,2), stddev_amount_for_day double, z_score double, "
    "detected_at timestamp_ntz")

CUSTOMER_HISTORY = _schema(
    "customer_id string, email string, first_name string, last_name string, gender string, age int, "
    "city string, country string, registration_date date, customer_lifetime_value decimal(10,2), "
    "preferred_category string, is_premium boolean, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "is_current boolean")

SALES_LINE_FACTS = _schema(
    "order_id string, order_date timestamp_ntz, customer_id string, traffic_source string, product_id string, "
    "category string, quantity bigint, unit_price decimal(10,2), total_price decimal(10,2), "
    "customer_country string, is_premium boolean, catalog_category string, list_price decimal(10,2), "
    "unit_cost decimal(10,2), margin decimal(18,2)")

NET_SALES_LINES = _schema(
    "order_id string, customer_id string, order_date timestamp_ntz, product_id string, category string, "
    "quantity bigint, total_price decimal(10,2), discount decimal(18,2), net_amount decimal(18,2)")

RAW_TABLES = {
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
}

MART_TABLES = {
    "stg_daily_sales": STG_DAILY_SALES,
    "dwh_customer_360": DWH_CUSTOMER_360,
    "dwh_product_performance": DWH_PRODUCT_PERFORMANCE,
    "cohort_retention": COHORT_RETENTION,
    "realtime_metrics": REALTIME_METRICS,
    "dwh_demand_forecast": DWH_DEMAND_FORECAST,
    "dwh_order_anomalies": DWH_ORDER_ANOMALIES,
}

ALL_TABLES = {**RAW_TABLES, **MART_TABLES}
