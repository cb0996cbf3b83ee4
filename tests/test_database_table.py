"""Extracts from a database file: what the database is asked for, and a whole ingest run.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import sqlite3
from contextlib import closing
from decimal import Decimal

import pytest
from pyspark.sql import datasource as ds
from storewright.sources.database_table import DatabaseTableReader, KeyRange
from storewright.specs import EXTRACT_SCHEMAS

UTC = dt.timezone.utc
SINCE = dt.datetime(2025, 6, 1, tzinfo=UTC)
RUN = dt.datetime(2025, 7, 2, 5, tzinfo=UTC)
TIMES = [None, "2025-05-31 23:59:59", "2025-06-01 00:00:00", "2025-06-01 00:00:01", "2025-06-20 10:00:00.25"]


@pytest.fixture()
def shop(spark, scratch_dir):
    """A database of 50 products; a fifth of them has each of ``TIMES``, and one has no id."""
    path = f"{scratch_dir}/shop.db"
    with closing(sqlite3.connect(path)) as db:
        db.execute("CREATE TABLE products (product_id INTEGER, name TEXT, category_id INTEGER, price REAL, updated_at TEXT, note TEXT)")
        rows = [(i or None, f"product {i}", i % 3, i + 0.1, TIMES[i % 5], "x") for i in range(50)]
        db.executemany("INSERT INTO products VALUES (?, ?, ?, ?, ?, ?)", rows)
        db.commit()
    return path


def test_the_database_filters(shop):
    """The reader returns only later rows by itself, and leaves to Spark what it doesn't know."""
    options = {"driver": "sqlite3", "connection": f'{{"database": "{shop}"}}', "table": "products"}
    reader = DatabaseTableReader(EXTRACT_SCHEMAS["products"], options)
    unknown = ds.StringContains(("name",), "1")
    assert [*reader.pushFilters([ds.IsNotNull(("updated_at",)), ds.GreaterThan(("updated_at",), SINCE), unknown])] == [unknown]
    assert {r[-1] for r in reader.read(KeyRange())} == {*TIMES[3:]}
