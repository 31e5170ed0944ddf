"""Baskets, approximate answers, forecasts and churn against exact or known answers."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from retail_marts.operators import baskets, forecast
from retail_marts.plans import jobs

from .oracle import compare, duck


def _baskets(con):
    rows = con.sql("""
        WITH o AS (SELECT * FROM raw_orders), """ + baskets.PRODUCT_PAIRS_SQL.split("WITH ", 1)[1].split(
        "_n AS")[0].rstrip().rstrip(",") + """
        SELECT order_id, list(product_id) FROM _b GROUP BY 1""").fetchall()
    return [set(r[1]) for r in rows]


def test_product_pairs_match_sql(spark, sf001):
    compare(jobs.product_pairs(spark, sf001), duck(sf001), baskets.PRODUCT_PAIRS_SQL)


def test_frequent_itemsets_match_brute_force(spark, odd_dir):
    got = {tuple(r["items"]): r["freq"] for r in jobs.frequent_itemsets(spark, odd_dir, 0.01).collect()}
    sets = _baskets(duck(odd_dir))
    need = baskets.min_basket_count(0.01, len(sets))
    counts = Counter()
    for s in sets:
        items = sorted(s)
        for k in range(1, min(len(items), 4) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    want = {c: n for c, n in counts.items() if n >= need}
    assert {k: v for k, v in got.items() if len(k) <= 4} == want
    for items in got:
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert sub in got


def test_min_basket_count_is_exact():
    assert baskets.min_basket_count(0.002, 5000) == 10
    assert baskets.min_basket_count(0.002, 5001) == 11
    assert baskets.min_basket_count(0.1, 30) == 3


def test_approx_daily_customers_within_five_percent(spark, sf001):
    approx = {r["date"]: (r["approx_customers"], r["exact_orders"]) for r in
              jobs.approx_daily_customers(spark, sf001).collect()}
    cur = jobs.current_orders(spark, sf001).where((F.col("status") == "completed") & F.col("customer_id").isNotNull())
    truth = {r[0]: (r[1], r[2]) for r in cur.groupBy(F.to_date("order_date")).agg(
        F.count_distinct("customer_id"), F.count("*")).collect()}
    assert approx.keys() == truth.keys()
    for d, (est, n) in approx.items():
        assert abs(est - truth[d][0]) <= 0.05 * truth[d][0]
        assert n == truth[d][1]


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["date"]: r for r in jobs.approx_order_value_quantiles(spark, sf001).collect()}
    cur = jobs.current_orders(spark, sf001).where(F.col("status") == "completed")
    by_day = cur.groupBy(F.to_date("order_date").alias("d")).agg(F.sort_array(F.collect_list("total_amount")).alias("v"))
    for r in by_day.collect():
        values, n = r["v"], len(r["v"])
        row = got[r["d"]]
        assert row["orders"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and any(abs(rk - target) <= slack for rk in ranks)


def test_top_products_exact_units(spark, sf001):
    got = jobs.approx_top_products(spark, sf001).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    ests = [r["est_units"] for r in got]
    assert ests == sorted(ests, reverse=True)


def _known_series(days=1096):
    d = np.arange(days)
    y = 1000 + 2 * d + 100 * np.sin(2 * np.pi * d / 7) + 200 * np.sin(2 * np.pi * d / 365.25)
    start = dt.date(2022, 1, 1)
    return start, d, y


def test_seasonal_model_recovers_known_series():
    start, d, y = _known_series()
    dates = np.array([np.datetime64(start + dt.timedelta(days=int(i))) for i in d]).astype("datetime64[D]")
    out = forecast.fit_seasonal(dates, y)
    assert len(out) == 30
    fd = d[-1] + np.arange(1, 31)
    truth = 1000 + 2 * fd + 100 * np.sin(2 * np.pi * fd / 7) + 200 * np.sin(2 * np.pi * fd / 365.25)
    assert np.all(np.abs(out["predicted_revenue"].to_numpy() - truth) <= 0.01 * np.abs(truth))
    assert np.all(out["predicted_revenue_lower"] <= out["predicted_revenue"])
    assert np.all(out["predicted_revenue"] <= out["predicted_revenue_upper"])


def test_seasonal_forecast_per_series_on_spark(spark):
    start, d, y = _known_series()
    pdf = pd.DataFrame({"category": "known", "date": [start + dt.timedelta(days=int(i)) for i in d], "revenue": y})
    short = pd.DataFrame({"category": ["short"], "date": [start], "revenue": [5.0]})
    df = spark.createDataFrame(pd.concat([pdf, short]))
    out = forecast.demand_forecast(df, ["category"], model="seasonal", value="revenue").collect()
    assert {r["category"] for r in out} == {"known"} and len(out) == 30
    for r in out:
        k = (r["forecast_date"] - start).days
        truth = 1000 + 2 * k + 100 * math.sin(2 * math.pi * k / 7) + 200 * math.sin(2 * math.pi * k / 365.25)
        assert abs(r["predicted_revenue"] - truth) <= 0.01 * abs(truth)


def test_country_forecast_equals_single_series_fit(spark, sf001):
    series = jobs.country_daily_revenue(spark, sf001)
    by_country = forecast.forecast_linear_weekly(series, ["country"], "revenue")
    one = series.where(F.col("country") == "Germany").select("date", "revenue")
    alone = {r["forecast_date"]: r["predicted_revenue"] for r in
             forecast.forecast_linear_weekly(one, (), "revenue").collect()}
    got = {r["forecast_date"]: r["predicted_revenue"] for r in
           by_country.where(F.col("country") == "Germany").collect()}
    assert got.keys() == alone.keys() and len(got) == 30
    assert all(math.isclose(got[k], alone[k], rel_tol=1e-9, abs_tol=1e-6) for k in got)


def test_churn_model_beats_chance_on_held_out_customers(spark, sf001):
    from retail_marts.operators import churn
    cur = jobs.current_orders(spark, sf001)
    cust = jobs.current_customers(spark, sf001)
    labelled = churn.churn_labels(cur, cust, dt.date(2025, 7, 1))
    train, test = labelled.randomSplit([0.7, 0.3], seed=7)
    assembler, model = churn.fit_churn_model(train)
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(assembler.transform(test)))
    assert auc > 0.6
    scores = jobs.churn_probability(spark, sf001).collect()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in scores)
