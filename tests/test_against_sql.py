"""Every job with reference SQL returns the same rows as DuckDB on the same files.

Runs on sf0.01 and on the small folder of odd rows (nulls, repeated rows,
repeated keys, off-vocabulary values).
"""

from __future__ import annotations

import pytest

from retail_marts.operators import (anomalies, cohorts, customers, forecast, identities, line_facts, products, quality,
                                    reorder, restatement, revenue_drivers, sales, versions)
from retail_marts.plans import jobs

from .oracle import compare, duck

CASES = {
    "current_orders": (jobs.current_orders, versions.CURRENT_ORDERS_SQL),
    "current_customers": (jobs.current_customers, versions.CURRENT_CUSTOMERS_SQL),
    "current_products": (jobs.current_products, versions.CURRENT_PRODUCTS_SQL),
    "customer_history": (jobs.customer_history, versions.CUSTOMER_HISTORY_SQL),
    "daily_sales": (jobs.daily_sales, sales.DAILY_SALES_SQL),
    "last_n_days": (jobs.last_n_days, sales.LAST_N_DAYS_SQL),
    "category_daily_sales": (jobs.category_daily_sales, sales.CATEGORY_DAILY_SALES_SQL),
    "executive_summary": (jobs.executive_summary, sales.EXECUTIVE_SUMMARY_SQL),
    "monthly_revenue_growth": (jobs.monthly_revenue_growth, sales.MONTHLY_REVENUE_GROWTH_SQL),
    "rolling_7day_revenue": (jobs.rolling_7day_revenue, sales.ROLLING_7DAY_REVENUE_SQL),
    "weekday_profile": (jobs.weekday_profile, sales.WEEKDAY_PROFILE_SQL),
    "customer_360": (jobs.customer_360, customers.CUSTOMER_360_SQL),
    "favorite_category": (jobs.favorite_category, customers.FAVORITE_CATEGORY_SQL),
    "top_customers": (jobs.top_customers, customers.TOP_CUSTOMERS_SQL),
    "segment_summary": (jobs.segment_summary, customers.SEGMENT_SUMMARY_SQL),
    "segment_by_country": (jobs.segment_by_country, customers.SEGMENT_BY_COUNTRY_SQL),
    "premium_vs_standard": (jobs.premium_vs_standard, customers.PREMIUM_VS_STANDARD_SQL),
    "stated_vs_computed_ltv": (jobs.stated_vs_computed_ltv, customers.STATED_VS_COMPUTED_LTV_SQL),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, customers.REPEAT_PURCHASE_RATE_SQL),
    "interpurchase_gaps": (jobs.interpurchase_gaps, customers.INTERPURCHASE_GAPS_SQL),
    "new_vs_returning_daily": (jobs.new_vs_returning_daily, customers.NEW_VS_RETURNING_DAILY_SQL),
    "age_band_revenue": (jobs.age_band_revenue, customers.AGE_BAND_REVENUE_SQL),
    "channel_performance": (jobs.channel_performance, customers.CHANNEL_PERFORMANCE_SQL),
    "country_mismatch": (jobs.country_mismatch, customers.COUNTRY_MISMATCH_SQL),
    "product_performance": (jobs.product_performance, products.PRODUCT_PERFORMANCE_SQL),
    "monthly_product_sales": (jobs.monthly_product_sales, products.MONTHLY_PRODUCT_SALES_SQL),
    "abc_xyz_matrix": (jobs.abc_xyz_matrix, products.ABC_XYZ_MATRIX_SQL),
    "abc_by_category": (jobs.abc_by_category, products.ABC_BY_CATEGORY_SQL),
    "top_products_per_category": (jobs.top_products_per_category, products.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "brand_share": (jobs.brand_share, products.BRAND_SHARE_SQL),
    "product_margin": (jobs.product_margin, products.PRODUCT_MARGIN_SQL),
    "inactive_product_sales": (jobs.inactive_product_sales, products.INACTIVE_PRODUCT_SALES_SQL),
    "catalog_price_deviation": (jobs.catalog_price_deviation, products.CATALOG_PRICE_DEVIATION_SQL),
    "cohort_retention": (jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    "cohort_revenue": (jobs.cohort_revenue, cohorts.COHORT_REVENUE_SQL),
    "cohort_retention_by_channel": (jobs.cohort_retention_by_channel, cohorts.COHORT_RETENTION_BY_CHANNEL_SQL),
    "category_cohort_retention": (jobs.category_cohort_retention, cohorts.CATEGORY_COHORT_RETENTION_SQL),
    "sales_restatement": (jobs.sales_restatement, restatement.SALES_RESTATEMENT_SQL),
    "sales_line_facts": (jobs.sales_line_facts, line_facts.SALES_LINE_FACTS_SQL),
    "retention_matrix": (jobs.retention_matrix, cohorts.RETENTION_MATRIX_SQL),
    "daily_amount_stats": (jobs.daily_amount_stats, anomalies.DAILY_AMOUNT_STATS_SQL),
    "order_anomalies": (jobs.order_anomalies, anomalies.ORDER_ANOMALIES_SQL),
    "key_format_check": (jobs.key_format_check, quality.KEY_FORMAT_CHECK_SQL),
    "order_totals_check": (jobs.order_totals_check, quality.ORDER_TOTALS_CHECK_SQL),
    "orphan_lines": (jobs.orphan_lines, quality.ORPHAN_LINES_SQL),
    "line_price_check": (jobs.line_price_check, quality.LINE_PRICE_CHECK_SQL),
    "duplicate_order_report": (jobs.duplicate_order_report, quality.DUPLICATE_ORDER_REPORT_SQL),
    "late_arrival_report": (jobs.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "null_profile": (jobs.null_profile, quality.NULL_PROFILE_SQL),
    "order_status_changes": (jobs.order_status_changes, quality.ORDER_STATUS_CHANGES_SQL),
    "status_mix_daily": (jobs.status_mix_daily, quality.STATUS_MIX_DAILY_SQL),
    "cancellation_rate_by_payment": (jobs.cancellation_rate_by_payment, quality.CANCELLATION_RATE_BY_PAYMENT_SQL),
    "discount_impact": (jobs.discount_impact, quality.DISCOUNT_IMPACT_SQL),
    "shipping_by_country": (jobs.shipping_by_country, quality.SHIPPING_BY_COUNTRY_SQL),
    "hourly_order_profile": (jobs.hourly_order_profile, quality.HOURLY_ORDER_PROFILE_SQL),
    "order_calendar": (jobs.order_calendar, quality.ORDER_CALENDAR_SQL),
    "customer_identities": (jobs.customer_identities, identities.CUSTOMER_IDENTITIES_SQL),
    "reorder_points": (jobs.reorder_points, reorder.REORDER_POINTS_SQL),
    "revenue_change_drivers": (jobs.revenue_change_drivers, revenue_drivers.REVENUE_CHANGE_DRIVERS_SQL),
    "basket_size_distribution": (jobs.basket_size_distribution, quality.BASKET_SIZE_DISTRIBUTION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_sf001(spark, sf001, name):
    job, sql = CASES[name]
    compare(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    compare(job(spark, odd_dir), duck(odd_dir), sql)
