"""Persons behind accounts, reorder points and customer value, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from retail_marts.operators import identities, reorder
from retail_marts.plans import jobs
from retail_marts.sources.schemas import RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PRODUCTS

AS_OF = dt.date(2026, 1, 2)


def rows(spark, schema, records):
    """Records given as dicts; columns they don't name are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in records], schema)


def orders(spark, records):
    return rows(spark, RAW_ORDERS, [{"order_id": f"O{i}", "status": "completed"} | r for i, r in enumerate(records)])


def persons(spark, held):
    """Result for made-up accounts and their addresses."""
    table = rows(spark, RAW_CUSTOMERS, [{"customer_id": c, "email": e} for c, e in held])
    return {r["customer_id"]: (r["person_id"], r["accounts"]) for r in identities.customer_identities(table).collect()}


def test_addresses_link_accounts_over_a_long_chain(spark):
    chain = [(f"C{i:03}", f"link{j}@shop.test") for i in range(60) for j in (i, i + 1)]
    random.Random(5).shuffle(chain)
    crowd = [(f"D{i:03}", " Office@shop.test\n" if i % 2 else "office@SHOP.test") for i in range(40)]
    alone = [("E1", None), ("E2", None), ("E3", ""), ("E4", "  "), ("E5", "own@shop.test"), ("E5", "own@shop.test")]
    got = persons(spark, chain + crowd + alone)
    assert got == ({f"C{i:03}": ("C000", 60) for i in range(60)} | {f"D{i:03}": ("D000", 40) for i in range(40)}
                   | {f"E{i}": (f"E{i}", 1) for i in range(1, 6)})
    assert persons(spark, []) == {}


def test_reorder_point_covers_the_asked_share_of_windows(spark):
    draw = random.Random(8)
    first = dt.datetime(2025, 3, 1, 12)
    sales = [(p, draw.randrange(60), draw.randrange(1, 9)) for p in ("P1", "P2") for _ in range(25)] + [("P3", 58, 4)]
    current = orders(spark, [{"order_date": first + dt.timedelta(days=d)} for _, d, _ in sales]
                     + [{"order_date": first + dt.timedelta(days=59)}])
    items = rows(spark, RAW_ORDER_ITEMS, [{"order_id": f"O{i}", "product_id": p, "quantity": q} for i, (p, _, q) in enumerate(sales)])
    catalogue = rows(spark, RAW_PRODUCTS, [{"product_id": p, "is_active": p != "P5"} for p in ("P1", "P2", "P3", "P4", "P5")])
    for lead, level in ((1, 0.5), (7, 0.9), (7, 1.0), (30, 0.95)):
        got = {r["product_id"]: tuple(r)[1:] for r in reorder.reorder_points(current, items, catalogue, lead, level).collect()}
        want = {"P4": (0, None, None)}
        for product in ("P1", "P2", "P3"):
            own = [(d, q) for p, d, q in sales if p == product]
            units = sorted(sum(q for d, q in own if s <= d < s + lead) for s in range(min(own)[0], 60 - lead + 1))
            point = next((u for u in units if sum(v <= u for v in units) * 100 >= round(level * 100) * len(units)), None)
            want[product] = (len(units), sum(units) / len(units) if units else None, point)
        assert got.keys() == want.keys()
        for product, (windows, mean, point) in want.items():
            assert got[product][0] == windows and got[product][2] == point
            assert got[product][1] == mean or abs(got[product][1] - mean) < 1e-9


def test_value_forecast_meets_the_spending_that_followed(spark, sf001):
    """The forecast of an earlier date against the real spending after it: right in total, and better than repeating the past."""
    start, days = dt.date(2025, 9, 1), 90
    forecast = {r["customer_id"]: r["expected_spent"] for r in jobs.customer_value_forecast(spark, sf001, start, days).collect()}
    before, after = dict.fromkeys(forecast, 0.0), dict.fromkeys(forecast, 0.0)
    for r in jobs.current_orders(spark, sf001).where("status = 'completed' and customer_id is not null").collect():
        gone = (r["order_date"].date() - start).days
        side = after if 0 < gone <= days else before if -days < gone <= 0 else None
        if side is not None and r["customer_id"] in side:
            side[r["customer_id"]] += float(r["total_amount"] - (r["discount_amount"] or 0))
    total = sum(after.values())
    assert abs(sum(forecast.values()) - total) < 0.3 * total
    assert sum(abs(forecast[c] - after[c]) for c in after) < sum(abs(before[c] - after[c]) for c in after)
