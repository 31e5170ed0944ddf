"""Month-end segments, enriched customer snapshots and forecast backtests, checked against the jobs they build on."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from retail_marts.operators import customers, forecast
from retail_marts.plans import jobs, refresh
from retail_marts.sources import warehouse


def test_month_end_segments_equal_snapshots_of_those_dates(spark, sf0001):
    current = jobs.current_orders(spark, sf0001)
    moves = jobs.segment_migration(spark, sf0001).collect()
    ends = sorted({m["snapshot_date"] for m in moves})
    assert ends[-1] == dt.date(2025, 12, 31)
    assert all(m["from_segment"] is None for m in moves if m["snapshot_date"] == ends[0])
    for end in (ends[0], ends[len(ends) // 2], ends[-1]):
        reached = Counter()
        for m in moves:
            if m["snapshot_date"] == end:
                reached[m["to_segment"]] += m["customers"]
        snapshot = customers.customer_360(current, end).groupBy("customer_segment").count().collect()
        assert reached == {r["customer_segment"]: r["count"] for r in snapshot}
    for before, after in zip(ends, ends[1:]):
        held, left = Counter(), Counter()
        for m in moves:
            if m["snapshot_date"] == before:
                held[m["to_segment"]] += m["customers"]
            if m["snapshot_date"] == after and m["from_segment"]:
                left[m["from_segment"]] += m["customers"]
        assert held == left


def test_enriched_snapshot_fills_two_columns_and_keeps_the_rest(spark, sf0001, scratch_dir):
    plain = jobs.customer_360(spark, sf0001, "2025-10-15")
    rich = refresh.customer_360_enriched(spark, sf0001, "2025-10-15", scratch_dir)
    filled = ["favorite_category", "churn_probability"]
    assert rich.drop(*filled, "updated_at").exceptAll(plain.drop(*filled)).isEmpty()
    assert rich.count() == plain.count()
    low, high, named = rich.agg(F.min("churn_probability"), F.max("churn_probability"),
                                F.count(F.when(F.col("favorite_category") != "", 1))).first()
    assert 0 <= low < high <= 1 and named > 0
    refresh.customer_360_enriched(spark, sf0001, "2025-11-15", scratch_dir)
    kept = warehouse.read_table(spark, scratch_dir, "dwh_customer_360").groupBy("run_id").count().collect()
    assert {r["run_id"] for r in kept} == {"2025-10-15-enriched", "2025-11-15-enriched"}


def test_backtest_sees_only_the_history(spark):
    # an invented series: 150 days of steady growth with a weekly swing
    days = [(dt.date(2025, 1, 1) + dt.timedelta(days=i), 1000.0 + 3 * i + 50 * (i % 7)) for i in range(150)]
    series = spark.createDataFrame(days, "date date, total_revenue double").withColumn(
        "total_revenue", F.col("total_revenue").cast("decimal(18,2)"))
    found = {r["cutoff"]: r for r in forecast.forecast_backtest(series).collect()}
    assert sorted(found) == [dt.date(2025, m, d) for m, d in ((1, 31), (2, 28), (3, 31), (4, 30))]
    assert all(r["days"] == 30 and r["linear_mae"] < 20 for r in found.values())
    history = series.where("date <= '2025-03-31'")
    for model, name in (("linear_weekly", "linear_mae"), ("seasonal", "seasonal_mae")):
        predicted = {r[0]: r[1] for r in forecast.demand_forecast(history, model=model).collect()}
        errors = [abs(predicted[day] - value) for day, value in days if day in predicted]
        assert abs(sum(errors) / 30 - found[dt.date(2025, 3, 31)][name]) < 1e-6
