"""Net sales lines, key repair and the revenue outlook, checked by the rules they keep."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_marts.operators import forecast, quality
from retail_marts.plans import jobs
from retail_marts.sources.raw import read_raw

CENT = Decimal("0.01")


@pytest.fixture(params=["sf0001", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def test_lines_add_up_to_their_order(spark, source, scratch_dir):
    lines = jobs.net_sales_lines(spark, source, scratch_dir).collect()
    orders = {r["order_id"]: r for r in jobs.current_orders(spark, source).where("status = 'completed'").collect()}
    by_order = defaultdict(list)
    for line in lines:
        by_order[line["order_id"]].append(line)
    given = Counter(r["order_id"] for r in read_raw(spark, source, "raw_order_items").select("order_id").collect())
    assert {k: len(v) for k, v in by_order.items()} == {k: given[k] for k in orders if given[k]}
    for order_id, own in by_order.items():
        discount = orders[order_id]["discount_amount"] or Decimal(0)
        weights = [max(line["total_price"], 0) for line in own]
        weights = weights if sum(weights) else [1] * len(own)
        for name, amount in (("discount", discount), ("net_amount", orders[order_id]["total_amount"] - discount)):
            assert sum(line[name] for line in own) == amount
            for line, weight in zip(own, weights):
                assert abs(line[name] - amount * weight / sum(weights)) < CENT
    daily = {r["date"]: r["total_revenue"] for r in jobs.daily_sales(spark, source).collect()}
    per_day = defaultdict(Decimal)
    for line in lines:
        per_day[line["order_date"].date()] += line["net_amount"]
    assert per_day == daily
    assert Counter(jobs.net_sales_lines(spark, source, scratch_dir).collect()) == Counter(lines)


def test_order_ids_hold_a_real_date(spark):
    """Made-up ids on both sides of each month's end."""
    days = [f"{y}{m:02}{d:02}" for y in ("2023", "2024", "1900", "2000", "0001") for m in range(14) for d in (0, 1, 28, 29, 30, 31, 32)]

    def real(text):
        try:
            return bool(dt.date(int(text[:4]), int(text[4:6]), int(text[6:])))
        except ValueError:
            return False

    ids = spark.createDataFrame([(f"ORD{d}1", d) for d in days], "id string, day string")
    assert {r["day"] for r in ids.where(quality.order_id_ok(F.col("id"))).collect()} == {d for d in days if real(d)}


def test_outlook_intervals_hold_the_true_total(spark):
    """Made-up series with a known trend, a week, a year and noise, forecast from their first three years."""
    days, known = np.arange(1126), 1096
    level = 1000 + 2 * days + 100 * np.sin(2 * np.pi * days / 7) + 200 * np.sin(2 * np.pi * days / 365.25)
    values = level + np.random.default_rng(4).normal(0, 100, (240, len(days)))
    flat = spark.createDataFrame([(i, v[:known].tolist()) for i, v in enumerate(values)], "series long, v array<double>")
    series = flat.select("series", F.posexplode("v").alias("d", "total_revenue")).select(
        "series", F.date_add(F.lit(dt.date(2022, 1, 1)), F.col("d")).alias("date"), "total_revenue")
    inside, width = Counter(), defaultdict(dict)
    for r in forecast.revenue_outlook(series, keys=["series"]).collect():
        true = values[r["series"], known:known + r["days_ahead"]].sum()
        inside[r["days_ahead"]] += r["lower_total"] <= true <= r["upper_total"]
        width[r["series"]][r["days_ahead"]] = r["upper_total"] - r["lower_total"]
        assert r["lower_total"] <= r["expected_total"] <= r["upper_total"]
    assert all(0.7 <= inside[n] / 240 <= 0.9 for n in (1, 7, 30)), inside
    assert all(w[n] <= w[n + 1] for w in width.values() for n in range(1, 30))
