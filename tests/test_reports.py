"""Approximate reports within their tolerance, and readers of hand-kept files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import oracle
from storewright import jobs


def test_run_log_counts_events(spark):
    found = jobs.load_run_log(spark, oracle.export_dir("sf0.001")).collect()
    rows = {(r["job"], r["tablename"]): (r["success_events"], r["error_events"]) for r in found}
    assert len(rows) == len(found) and all(r["last_message"] == "audit updated" for r in found if r["success_events"])
    assert rows["retailer", "orders"] == (3, 0) and rows["supplier", "suppliers"] == (2, 0)
    assert rows["retailer", None] == rows["supplier", None] == (0, 0) and rows["retailer", "coupons"] == (0, 1)


def test_most_outlet_ratings_agree_with_their_text(spark):
    scores = jobs.review_rating_scores(spark, oracle.export_dir("sf0.001"))
    both = scores.filter("id like 'outlet-%' and rating_class is not null and predicted_class is not null")
    share, flagged = both.agg(F.avg(F.expr("cast(not disagrees as int)")), F.count_if("disagrees")).first()
    assert share >= 0.8 and flagged > 0
    assert scores.filter("trim(coalesce(review_text, '')) = '' and predicted_class is not null").count() == 0


def test_approximate_buyers_are_near_the_exact_number(spark):
    sf_dir = oracle.export_dir("sf0.001")
    found = jobs.approx_daily_unique_customers(spark, sf_dir)
    day, n = found.columns[:2]
    lines = jobs._sale_lines(jobs._silver(spark, sf_dir))
    exact = lines.groupBy("order_date").agg(F.count_distinct("customer_id").alias("n"))
    exact = {r["order_date"]: r["n"] for r in exact.collect()}
    for r in found.collect():
        assert r[n] == pytest.approx(exact[r[day]], rel=0.1, abs=1)
