"""Bronze tables by name: what a second run keeps, and the column profile against plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest

import oracle
from storewright import jobs
from storewright.sources import catalogue
from storewright.specs import EXTRACT_SCHEMAS, REVIEW_SCHEMA

AT = dt.datetime(2025, 7, 2, 5, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("export", ["sf0.001", "odd"])
def test_profile_matches_sql(spark, export):
    folder = oracle.export_dir(export)
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jobs.profile_bronze_tables(spark, folder).collect()}
    assert len(found) == sum(len(catalogue.bronze_types(t)) for t in catalogue.BRONZE_TABLES)
    con = oracle.duck(folder)
    for table, schema in EXTRACT_SCHEMAS.items():
        for i, name in enumerate(schema.fieldNames(), 1):
            counts = con.sql(f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}) FROM shop_{table}").fetchall()[0]
            assert found[table, name] == (i, catalogue.bronze_types(table)[name], *counts)
    reviews = jobs.decode_review_payloads(spark, folder).toPandas()
    for name in REVIEW_SCHEMA.fieldNames():
        assert found["customer_reviews", name][2:] == (len(reviews), reviews[name].isna().sum(), reviews[name].nunique())
