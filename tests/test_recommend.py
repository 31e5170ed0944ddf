"""Recommendations, on made-up purchases of two groups of customers that share no product."""

from __future__ import annotations

import random

import numpy as np

from retail_marts.operators.recommend import Catalogue, recommend_products


def test_own_group_comes_first(spark):
    rng = random.Random(3)
    bought = {f"{group}{i}": {f"{group}-{p}" for p in rng.sample(range(12), 8)} for group in "ab" for i in range(40)}
    bought["a0"] |= {f"a-{p}" for p in range(12)}  # has the whole range of the group
    orders = [(c, c, "completed") for c in bought] + [("x", "a1", "cancelled"), ("y", None, "completed")]
    lines = [(c, p) for c, products in bought.items() for p in products] * 2 + [("x", "b-1"), ("y", "c-1")]
    off = {"a-3", "b-5"}
    catalogue = [(f"{g}-{p}", f"{g}-{p}" not in off) for g in "ab" for p in range(12)] + [("never sold", True), ("c-1", True)]
    found = recommend_products(spark.createDataFrame(orders, "order_id string, customer_id string, status string"),
                               spark.createDataFrame(lines, "order_id string, product_id string"),
                               spark.createDataFrame(catalogue, "product_id string, is_active boolean"))
    rows: dict[str, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r["customer_id"], r["rank"])):
        rows.setdefault(r["customer_id"], []).append(r)
    assert set(rows) == set(bought)
    for customer, own in rows.items():
        products, scores = [r["product_id"] for r in own], [r["score"] for r in own]
        left = {p for p, active in catalogue if active and p[1] == "-" and p[0] in "ab"} - bought[customer]
        assert [r["rank"] for r in own] == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len(set(products)) == 10 and set(products) <= left
        near = {p for p in left if p[0] == customer[0]}
        assert set(products[:len(near)]) == near


def test_no_purchases(spark):
    none = [spark.createDataFrame([], s) for s in ("order_id string, customer_id string, status string",
                                                   "order_id string, product_id string",
                                                   "product_id string, is_active boolean")]
    assert recommend_products(*none).collect() == []


def test_search_is_exact_without_scoring_every_product():
    rng = np.random.default_rng(5)
    lengths = rng.pareto(1.5, 20_000) + 0.1  # few products sell much
    vectors = (rng.standard_normal((20_000, 16)) * lengths[:, None]).astype(np.float32)
    offered = rng.random(20_000) < 0.9
    customers = (rng.standard_normal((3_000, 16)) * rng.random((3_000, 1))).astype(np.float32)
    favourites = np.argsort(-(customers @ vectors.T), axis=1)[:, :30]
    own = [f[rng.random(30) < 0.5] for f in favourites]
    search = Catalogue(vectors, offered)
    products, scores = search.best(customers, own, 10)
    assert search.scored < len(customers) * len(vectors) / 4
    for customer, bought, found, score in zip(customers, own, products, scores):
        every = vectors @ customer
        free = offered.copy()
        free[bought] = False
        assert free[found].all() and len(set(found)) == 10
        np.testing.assert_allclose(score, np.sort(every[free])[:-11:-1], rtol=1e-4)
        np.testing.assert_allclose(score, every[found], rtol=1e-4)


def test_search_with_few_products_left():
    search = Catalogue(np.eye(4, dtype=np.float32), np.array([True, True, False, True]))
    products, scores = search.best(np.array([[1, 2, 3, 0], [0, 0, 0, 0]], np.float32), [np.array([0]), np.array([], int)], 3)
    assert products[0, :2].tolist() == [1, 3] and scores[0].tolist() == [2, 0, -np.inf]
    assert products[1].tolist() == [0, 1, 3] and scores[1].tolist() == [0, 0, 0]
