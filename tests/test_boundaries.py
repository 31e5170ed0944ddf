"""Hand-computed boundary cases for the mart rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_marts.functions.rules import rfm_score, rfm_segment
from retail_marts.operators import anomalies, cohorts, customers, products, sales
from retail_marts.sources.schemas import RAW_ORDER_ITEMS, RAW_ORDERS

# Every order, line and customer id below is made up for these tests.
T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def _order(oid, amount, day=dt.date(2025, 3, 1), customer="CUST000000001", status="completed",
           discount="0.00", stamp=None):
    when = dt.datetime.combine(day, dt.time(10, 0))
    return (oid, customer, when, status, Decimal(amount), Decimal(discount), Decimal("0.00"), "card", "X",
            "Germany", "mobile", "direct", stamp or when + dt.timedelta(hours=5))


def _line(oid, product, qty, price, category="Books"):
    p = Decimal(price)
    return (oid, product, "Name", category, "Sub", "Brand", qty, p, p * qty, T0)


def test_daily_sales_hand_case(spark):
    orders = spark.createDataFrame([
        _order("A", "100.00", discount="10.00"), _order("B", "50.00"), _order("C", "70.00"),
        _order("D", "80.00", status="cancelled")], RAW_ORDERS)
    items = spark.createDataFrame([_line("A", "P1", 2, "20.00"), _line("A", "P2", 3, "20.00"),
                                   _line("B", "P1", 1, "50.00"), _line("D", "P1", 1, "80.00")], RAW_ORDER_ITEMS)
    r = sales.daily_sales(orders, items).collect()
    assert len(r) == 1
    assert (r[0]["total_orders"], r[0]["total_revenue"], r[0]["total_customers"],
            r[0]["avg_order_value"], r[0]["total_items_sold"]) == (2, Decimal("140.00"), 1, Decimal("70.00"), 6)


def test_average_order_value_truncates(spark):
    orders = spark.createDataFrame([_order("A", "10.00"), _order("B", "10.01")], RAW_ORDERS)
    r = customers.customer_metrics(orders, dt.date(2025, 3, 2)).first()
    assert r["total_spent"] == Decimal("20.01") and r["avg_order_value"] == Decimal("10.00")


@pytest.mark.parametrize("r,f,segment", [
    (30, 10, "Champions"), (30, 9, "Loyal Customers"), (30, 5, "Loyal Customers"),
    (31, 10, "Potential Loyalists"), (30, 4, "Potential Loyalists"), (90, 3, "Potential Loyalists"),
    (90, 1, "New Customers"), (0, 2, "At Risk"), (91, 1, "At Risk"), (91, 3, "At Risk"), (180, 20, "At Risk"),
    (181, 1, "Cant Lose Them"), (365, 1, "Cant Lose Them"), (366, 1, "Lost")])
def test_segment_rules(spark, r, f, segment):
    df = spark.createDataFrame([(r, f)], "r int, f long")
    assert df.select(rfm_segment(F.col("r"), F.col("f"))).first()[0] == segment


@pytest.mark.parametrize("r,f,m,score", [
    (30, 20, "5000", "555"), (60, 10, "2000", "444"), (90, 5, "1000", "333"), (180, 2, "500", "222"),
    (181, 1, "499.99", "111")])
def test_score_digits(spark, r, f, m, score):
    df = spark.createDataFrame([(r, f, Decimal(m))], "r int, f long, m decimal(18,2)")
    assert df.select(rfm_score(F.col("r"), F.col("f"), F.col("m"))).first()[0] == score


@pytest.mark.parametrize("revenues,classes", [
    (["80", "15", "5"], ["A", "B", "C"]),
    (["50", "20", "20", "10"], ["A", "B", "B", "C"]),
    (["7"], ["C"]),
])
def test_abc_cutoffs_and_ties(spark, revenues, classes):
    rows = [(f"P{i}", Decimal(v)) for i, v in enumerate(revenues)]
    df = spark.createDataFrame(rows, "product_id string, total_revenue decimal(18,2)")
    got = {r["product_id"]: r["abc_category"] for r in products.abc_classify(df).collect()}
    assert [got[f"P{i}"] for i in range(len(revenues))] == classes


def test_abc_two_phase_equals_single_window(spark):
    rows = [(f"P{i}", Decimal((i * 7919) % 1000) + Decimal("0.50") * (i % 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "product_id string, total_revenue decimal(18,2)")
    two = {r["product_id"]: r["cum"] for r in products.descending_cumulative(df, "total_revenue").collect()}
    one = {r["product_id"]: r["cum"] for r in products.descending_cumulative(
        df.withColumn("g", F.lit(1)), "total_revenue", partition_by=["g"]).collect()}
    assert two == one


@pytest.mark.parametrize("units,klass", [([3, 5], "X"), ([1, 3], "Y"), ([1, 9], "Z"), ([7], "X")])
def test_xyz_exact_cutoffs(spark, units, klass):
    n, s, q = len(units), sum(units), sum(u * u for u in units)
    df = spark.createDataFrame([(n, Decimal(s), Decimal(q))], "_n long, _s decimal(38,0), _q decimal(38,0)")
    assert products.xyz_classify(df).first()["xyz_category"] == klass


def test_retention_rounds_half_to_even(spark):
    rows = [_order(f"O{i}", "10.00", dt.date(2025, 1, 31), f"CUST{i:09d}") for i in range(32)]
    rows.append(_order("R1", "10.00", dt.date(2025, 2, 1), "CUST000000000"))
    rows.append(_order("X1", "10.00", dt.date(2025, 1, 5), "CUST000000099", status="cancelled"))
    rows.append(_order("X2", "10.00", dt.date(2025, 2, 5), "CUST000000099"))
    got = {(r["cohort_month"], r["month_number"]): r["retention_rate"]
           for r in cohorts.cohort_retention(spark.createDataFrame(rows, RAW_ORDERS)).collect()}
    assert got[(dt.date(2025, 1, 1), 0)] == 100.0
    assert got[(dt.date(2025, 1, 1), 1)] == 3.12
    assert got[(dt.date(2025, 2, 1), 0)] == 100.0


def test_retention_stops_after_twelve_months(spark):
    days = [dt.date(2025, 1, 10), dt.date(2026, 1, 10), dt.date(2026, 2, 10)]
    rows = [_order(f"O{i}", "10.00", d) for i, d in enumerate(days)]
    got = sorted(r["month_number"] for r in cohorts.cohort_retention(spark.createDataFrame(rows, RAW_ORDERS)).collect())
    assert got == [0, 12]


def _day_orders(amounts):
    d = dt.date(2026, 1, 1)
    return [_order(f"O{i}", a, d, f"CUST{i:09d}") for i, a in enumerate(amounts)]


def test_anomaly_flags_beyond_three_deviations(spark):
    df = spark.createDataFrame(_day_orders(["10.00"] * 10 + ["120.00"]), RAW_ORDERS)
    r = anomalies.order_anomalies(df, dt.date(2026, 1, 2)).collect()
    assert len(r) == 1
    assert r[0]["avg_amount_for_day"] == Decimal("20.00")
    assert abs(r[0]["stddev_amount_for_day"] - 31.6228) < 1e-4 and abs(r[0]["z_score"] - 3.1623) < 1e-4


def test_anomaly_exactly_three_is_not_flagged(spark):
    df = spark.createDataFrame(_day_orders(["10.00"] * 9 + ["100.00"]), RAW_ORDERS)
    assert anomalies.order_anomalies(df, dt.date(2026, 1, 2)).count() == 0


def test_anomaly_equal_amounts_no_division(spark):
    df = spark.createDataFrame(_day_orders(["10.00"] * 15), RAW_ORDERS)
    assert anomalies.order_anomalies(df, dt.date(2026, 1, 2)).count() == 0
    stats = anomalies.daily_amount_stats(df).first()
    assert stats["stddev_amount"] == 0.0 and stats["max_abs_z"] == 0.0
