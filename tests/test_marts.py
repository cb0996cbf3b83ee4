"""The marts, histories and approximate reports over a small shop whose results were worked out by hand.

The shop is made up for the tests.  Product 101 has two suppliers, supplier 8
doesn't exist, and order 1010 has no lines.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import pytest

import oracle
from storewright import jobs
from storewright.sources.landed import LOAD_HOUR, REVIEW_FEED_SCHEMA, landed_schema
from storewright.specs import EXTRACT_SCHEMAS

DAY = "2024-01-01T00:00:00Z"
LINES = [
    (1001, 101, 1000), (1001, 102, 20), (1002, 102, 20), (1003, 111, 150), (1004, 115, 35),
    (1005, 118, 60), (1006, 116, 450), (1007, 113, 200), (1008, 120, 75), (1009, 119, 120),
]
SUPPLIED = [(1, 101), (1, 102), (2, 103), (3, 101), (3, 104), (4, 105), (5, 106), (6, 107), (7, 108), (8, 109)]
REVIEWS = [(101, 5, "good"), (101, 4, None), (101, 2, "bad"), (102, 3, "fair"), (103, None, "?"), (999, 1, "lost")]

FIRST = {
    "categories": [(n, f"category {n}", DAY) for n in range(1, 11)],
    "products": [(n, f"product {n}", (n - 101) % 10 + 1, Decimal(9), DAY) for n in range(101, 121)],
    "customers": [(n, f"customer {n}", f"{n}@example.com", DAY) for n in range(1, 11)],
    "orders": [(1000 + n, n, DAY, Decimal(5), DAY) for n in range(1, 11)],
    "order_items": [(i, order, product, 1, Decimal(price), DAY) for i, (order, product, price) in enumerate(LINES, 1)],
    "suppliers": [(n, f"supplier {n}", *[None] * 6, DAY) for n in range(1, 8)],
    "product_suppliers": [(supplier, product, Decimal(3), DAY) for supplier, product in SUPPLIED],
}


def export(spark, folder, later=None):
    """Write the shop as one export, with ``later`` rows by table in a batch of the next day."""
    for table in EXTRACT_SCHEMAS:
        rows = [(*r, f"{table}_02012024.json") for r in FIRST[table]]
        rows += [(*r, f"{table}_03012024.json") for r in (later or {}).get(table, [])]
        spark.createDataFrame(rows, landed_schema(table)).write.parquet(f"{folder}/shop_{table}.parquet")
    body = json.dumps([
        {"id": f"r{i}", "customer_id": i, "product_id": product, "rating": rating, "review_text": text, "review_date": DAY}
        for i, (product, rating, text) in enumerate(REVIEWS)
    ])
    fetched = dt.datetime(2024, 1, 2, LOAD_HOUR, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(fetched, "u", 200, body)], REVIEW_FEED_SCHEMA).write.parquet(f"{folder}/review_feed.parquet")
    return folder


def by(df, key):
    found = {}
    for r in df.collect():
        found.setdefault(r[key], []).append(r)
    return found


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return export(spark, str(tmp_path_factory.mktemp("shop")))


def test_sales(spark, shop):
    rows = by(jobs.sales_summary(spark, shop), "product_id")
    assert len(rows) == 9 and sum(r[0]["total_units_sold"] for r in rows.values()) == 10
    assert sum(r[0]["total_sales"] for r in rows.values()) == 2130.0
    assert (rows[102][0]["total_units_sold"], rows[102][0]["total_sales"], rows[102][0]["unique_customers"]) == (2, 40.0, 2)


def test_engagement(spark, shop):
    rows = by(jobs.customer_engagement(spark, shop, as_of="2024-01-31"), "customer_id")
    assert sorted(rows) == [*range(1, 11)]
    assert {(r[0]["total_orders"], r[0]["days_since_last_order"]) for r in rows.values()} == {(1, 30)}
    assert rows[1][0]["total_spent"] == rows[1][0]["avg_order_value"] == 1020.0
    assert rows[10][0]["total_spent"] is None and rows[10][0]["avg_order_value"] is None


def test_products(spark, shop):
    rows = by(jobs.product_performance(spark, shop), "product_id")
    assert sum(map(len, rows.values())) == 21 and sum(r["total_revenue"] for rs in rows.values() for r in rs) == 3130.0
    assert [(r["avg_rating"], r["total_reviews"]) for r in rows[101]] == [(3.7, 2)] * 2
    assert (rows[103][0]["avg_rating"], rows[103][0]["total_reviews"]) == (0.0, 1)
    assert rows[109][0]["supplier_name"] is None and {rows[p][0]["supplier_name"] for p in range(110, 121)} == {None}


def test_suppliers(spark, shop):
    rows = by(jobs.supplier_analysis(spark, shop), "supplier_id")
    found = {s: (r[0]["total_products_supplied"], r[0]["total_units_sold"], r[0]["total_revenue"]) for s, r in rows.items()}
    assert found == {1: (2, 3, 1040.0), 3: (2, 1, 1000.0)} | {s: (1, 0, 0.0) for s in (2, 4, 5, 6, 7)}


def test_reviews(spark, shop):
    found = {
        p: (r[0]["avg_rating"], r[0]["total_reviews"], r[0]["positive_reviews"], r[0]["negative_reviews"])
        for p, r in by(jobs.customer_reviews_summary(spark, shop), "product_id").items()
    }
    expected = {p: (None, 0, 0, 0) for p in range(101, 121)}
    assert found == expected | {101: (3.7, 2, 2, 1), 102: (3.0, 1, 0, 0), 103: (None, 1, 0, 0)}


def test_marts_after_changes(spark, scratch_dir):
    """Past versions count in the plain marts, and only the newest ones in the current marts."""
    next_day = "2024-01-02T12:00:00Z"
    later = {
        "order_items": [(1, 1001, 101, 2, Decimal(1000), next_day)],
        "orders": [(1002, 2, DAY, Decimal(6), next_day)],
        "product_suppliers": [(3, 104, Decimal(4), next_day)],
    }
    folder = export(spark, scratch_dir + "/shop", later)
    for job, units, sales in ((jobs.sales_summary, 3, 3000.0), (jobs.sales_summary_current, 2, 2000.0)):
        row = by(job(spark, folder), "product_id")[101][0]
        assert (row["total_units_sold"], row["total_sales"]) == (units, sales)
    for job, spent in ((jobs.customer_engagement, 40.0), (jobs.customer_engagement_current, 20.0)):
        row = by(job(spark, folder), "customer_id")[2][0]
        assert (row["total_orders"], row["total_spent"]) == (1, spent)
    for job, n in ((jobs.product_performance, 22), (jobs.product_performance_current, 21)):
        assert job(spark, folder).count() == n


def test_customer_history(spark, scratch_dir):
    """Changes to and from NULL count only in the form that tells NULLs apart."""
    time = iter(f"2024-01-01T00:00:{i:02d}Z" for i in range(60))
    first = [(1, "A", "a"), (2, "B", None), (3, "C", "c"), (4, "D", "d"), (5, "E", "e"), (None, "N", "n")]
    second = [(1, "A", "a2"), (2, "B", "b"), (3, "C", "c"), (5, "E2", None), (6, "F", "f"), (None, "N", "n")]
    rows = [(*r, next(time), f"customers_{day}012024.json") for day, batch in (("02", first), ("03", second)) for r in batch]
    spark.createDataFrame(rows, landed_schema("customers")).write.parquet(f"{scratch_dir}/shop_customers.parquet")
    history = by(jobs.silver_customers(spark, scratch_dir), "customer_id")
    versions = {k: sorted((r["name"], r["email"], r["is_active"], r["is_quarantined"]) for r in rs) if k not in (2, 5) else len(rs) for k, rs in history.items()}
    assert versions == {
        1: [("A", "a", False, False), ("A", "a2", True, False)], 2: 1, 3: [("C", "c", True, False)], 4: [("D", "d", True, False)],
        5: 2, 6: [("F", "f", True, False)], None: [("N", "n", True, True)] * 2,
    }
    assert history[2][0]["is_quarantined"] and history[2][0]["email"] is None
    null_safe = jobs.silver_customers_null_safe(spark, scratch_dir)
    assert (null_safe.count(), null_safe.filter("is_active").count()) == (11, 8)


def test_approximate_order_values(spark):
    """Each quantile is the value of an order whose rank is within one per cent of the exact one."""
    sf_dir = oracle.export_dir("sf0.001")
    silver = jobs._silver(spark, sf_dir)
    values = {}
    for r in jobs.reports.order_line_totals(silver.orders, silver.order_items).collect():
        if r["line_total"] is not None and r["order_date"]:
            values.setdefault(r["order_date"].replace(day=1), []).append(float(r["line_total"]))
    found = {r["month"]: r for r in jobs.approx_order_value_quantiles(spark, sf_dir).collect()}
    assert {m: r["orders"] for m, r in found.items()} == {m: len(v) for m, v in values.items()}
    for month, exact in values.items():
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i for i, v in enumerate(sorted(exact), 1) if v == found[month][name]]
            assert ranks and min(abs(i - math.ceil(q * len(exact))) for i in ranks) <= 0.01 * len(exact)


def test_approximate_top_products(spark):
    sf_dir = oracle.export_dir("sf0.001")
    lines = [r[0] for r in jobs.silver_order_items(spark, sf_dir).filter("is_active and product_id is not null").select("product_id").collect()]
    exact = {p: lines.count(p) / len(lines) for p in {*lines}}
    found = {r["product_id"]: r["est_share"] for r in jobs.approx_top_products(spark, sf_dir).collect()}
    assert {p for p, share in exact.items() if share >= 0.01} <= {*found}
    assert all(exact[p] >= 0.005 and abs(share - exact[p]) <= 0.0025 for p, share in found.items())
