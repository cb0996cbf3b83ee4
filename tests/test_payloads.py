"""Changes in review payloads against a plain reading of the JSON."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

import oracle
from storewright import jobs
from storewright.plans import payloads

KINDS = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}


def expected(feeds):
    """Rows of ``feeds``: for each name its responses as (day, status, body)."""
    rows = set()
    for name, responses in feeds.items():
        days = {}
        for day, status, body in responses:
            if status == 200:
                for review in json.loads(body):
                    fields = days.setdefault(day, Counter())
                    fields.update((k, KINDS.get(type(v), "number")) for k, v in review.items())
        before = None
        for day in sorted(days):
            own = days[day]
            rows |= {(name, day, *f, n, "appeared" if before is not None and f not in before else None) for f, n in own.items()}
            rows |= {(name, day, *f, 0, "vanished") for f in (before or {}) if f not in own}
            before = own
    return rows


def test_made_up_payloads(spark):
    """The responses are made up for the test."""
    day = lambda n: dt.date(2025, 3, n)
    feeds = {
        "a": [
            (day(1), 200, '[{"id": "1", "rating": 5, "x.y": [1]}, {"id": "2", "rating": "5"}]'),
            (day(1), 500, '[{"lost": 1}]'),
            (day(3), 200, '[{"id": null, "Rating": 4.5}, {"id": "3", "x.y": {"a": 1}}]'),
            (day(4), 200, "[{}]"), (day(5), 200, "[]"), (day(6), 200, '[{"id": "1", "ok": true}]'),
        ],
        "b": [(day(3), 200, '[{"id": "1"}]')],
    }
    at = lambda d: dt.datetime(d.year, d.month, d.day, 23, tzinfo=dt.timezone.utc)
    tables = {n: spark.createDataFrame([(at(d), s, b) for d, s, b in rows], "fetched_at timestamp, status int, body string") for n, rows in feeds.items()}
    found = [tuple(r) for r in payloads.payload_changes(tables).collect()]
    assert len(found) == len({*found}) and {*found} == expected(feeds)


@pytest.mark.parametrize("export", ["sf0.001", "odd"])
def test_payloads_of_an_export(spark, export):
    folder = oracle.export_dir(export)
    con = oracle.duck(folder)
    feeds = {n: con.sql(f"SELECT CAST(fetched_at AS DATE), status, body FROM {n}").fetchall() for n in ("review_feed", "outlet_review_feed")}
    assert {tuple(r) for r in jobs.review_payload_changes(spark, folder).collect()} == expected(feeds)
