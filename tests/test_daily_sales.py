"""The daily sales mart counts buyers before names join, and small tasks do it."""

from __future__ import annotations

import datetime as dt

import pytest

from storewright import session
from storewright.plans import gold

DAY = dt.date(2024, 1, 1)


@pytest.fixture()
def mart(spark):
    orders = spark.createDataFrame([(1, DAY, 7), (2, DAY, 7), (3, DAY, None), (4, DAY, 8)], "order_id long, order_date date, customer_id long")
    items = spark.createDataFrame(
        [(1, 5, 2, 1.5), (2, 5, 1, 1.5), (3, 5, 1, 1.0), (4, 5, None, 1.0), (4, 6, 1, 3.0), (9, 5, 1, 9.0)],
        "order_id long, product_id long, quantity long, price double",
    )
    products = spark.createDataFrame([(5, "cup", 1), (5, "cup", 1), (5, "mug", 1), (6, None, 1)], "product_id long, name string, category_id long")
    categories = spark.createDataFrame([(1, "kitchen")], "category_id long, name string")
    return gold.daily_sales(orders, items, products, categories)


def test_repeated_products_count_sales_again_but_no_buyer_twice(mart):
    rows = {(r.product_id, r.product_name): (r.total_units_sold, r.total_sales, r.unique_customers) for r in mart.collect()}
    assert rows == {(5, "cup"): (8, 11.0, 2), (5, "mug"): (4, 5.5, 2), (6, None): (1, 3.0, 1)}


def test_names_are_no_part_of_the_groups_of_buyers(mart):
    plan = mart._jdf.queryExecution().optimizedPlan().toString().splitlines()
    groups = [line.split("[", 1)[1].split("]")[0] for line in plan if " Aggregate [" in line or line.startswith("Aggregate [")]
    assert groups and not [g for g in groups if "order_date" in g and "name" in g]


@pytest.mark.parametrize("key", session.TASK_INPUT)
def test_tasks_take_little_data_unless_the_session_says_otherwise(spark, key):
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        assert session.use_utc(spark).conf.get(key) == session.TASK_INPUT[key]
        spark.conf.set(key, "32m")
        assert session.use_utc(spark).conf.get(key) == "32m"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
