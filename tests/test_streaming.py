"""Streams give the same result as the batch computation, however they are cut and restarted.

Each test writes small hand-made batches as arrival files (one
``source_file=<name>`` folder per batch, modification times in batch order),
runs the stream to completion, and compares with the batch result over all
rows.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
from collections import Counter
from decimal import Decimal

import pytest

from storewright.functions.files import batch_date_of
from storewright.operators.history import build_history
from storewright.plans.silver import history_source
from storewright.sources.landed import REVIEW_FEED_SCHEMA, landed_schema
from storewright.sources.reviews import decode_payloads
from storewright.specs import HISTORIES
from storewright.streaming.reviews import ReviewSnapshotSink, read_responses_stream

P = Decimal

# Made-up order lines over four daily batches, with odd rows: a NULL key
# (twice, identical), a key repeated within one batch, a NULL quantity, an
# unchanged repeat and a price change.
ITEMS = {
    "order_items_01062025.json": [
        (1, 10, 100, 2, P("5.00"), "2025-05-31T10:00:00Z"),
        (2, 10, 101, 1, P("9.50"), "2025-05-31T10:00:00Z"),
        (None, 11, 100, 1, P("5.00"), "2025-05-31T11:00:00Z"),
        (None, 11, 100, 1, P("5.00"), "2025-05-31T11:00:00Z"),
    ],
    "order_items_02062025.json": [
        (1, 10, 100, 3, P("5.00"), "2025-06-01T09:00:00Z"),
        (1, 10, 100, 4, P("5.00"), "2025-06-01T12:00:00Z"),
        (3, 12, 102, None, P("1.25"), "2025-06-01T12:00:00Z"),
    ],
    "order_items_03062025.json": [
        (2, 10, 101, 1, P("9.50"), "2025-06-02T08:00:00Z"),
        (3, 12, 102, 2, P("1.25"), "2025-06-02T08:00:00Z"),
    ],
    "order_items_05062025.json": [
        (2, 10, 101, 1, P("8.75"), "2025-06-04T08:00:00Z"),
        (4, 13, 100, 1, P("5.00"), None),
    ],
}


def _stage(spark, folder: str, batches: dict[str, list], schema) -> None:
    """Write each batch as its own ``source_file=`` folder, in order, with increasing file times."""
    base = time.time() - 1000
    for i, (name, rows) in enumerate(batches.items()):
        target = os.path.join(folder, f"source_file={name}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(target)
        for f in glob.glob(os.path.join(target, "*")):
            os.utime(f, (base + 10 * i, base + 10 * i))


def _item_schema():
    s = landed_schema("order_items")
    from pyspark.sql import types as T

    return T.StructType([f for f in s.fields if f.name != "source_file"])


def _expected_history(spark):
    rows = [r + (name,) for name, batch in ITEMS.items() for r in batch]
    df = spark.createDataFrame(rows, landed_schema("order_items")).withColumn("batch_date", batch_date_of("source_file"))
    return build_history(history_source(df, "order_items"), HISTORIES["order_items"])


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


# Made-up review-service responses over two days, with a failure, a retry,
# a quoted number, an unknown extra field and an empty page.
RESPONSES = [
    (dt.datetime(2025, 6, 29, 23, 59), "u1", 200, '[{"id":"a","customer_id":1,"product_id":5,"rating":4,'
     '"review_text":"good","review_date":"2025-06-01"}]'),
    (dt.datetime(2025, 6, 30, 0, 1), "u2", 500, "server error"),
    (dt.datetime(2025, 6, 30, 0, 2), "u2", 200, '[{"id":"b","customer_id":"2","product_id":6,"rating":1,'
     '"review_text":"bad","review_date":"2025-06-02","extra":true},{"id":"c","rating":null}]'),
    (dt.datetime(2025, 6, 30, 1, 0), "u3", 200, "[]"),
]


def test_review_stream_lands_each_response_once(spark, scratch_dir):
    from pyspark.sql import functions as F

    feed = spark.createDataFrame(RESPONSES, REVIEW_FEED_SCHEMA)
    arrivals = os.path.join(scratch_dir, "arrivals")
    base = time.time() - 1000
    for i, row in enumerate(RESPONSES):
        target = os.path.join(arrivals, f"part{i}")
        feed.filter(F.col("url").eqNullSafe(row[1]) & (F.col("fetched_at") == F.lit(row[0]))).coalesce(1).write.parquet(
            target
        )
        for f in glob.glob(os.path.join(target, "*")):
            os.utime(f, (base + 10 * i, base + 10 * i))
    sink = ReviewSnapshotSink(spark, os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "errors"))
    stream = read_responses_stream(spark, os.path.join(arrivals, "*"), 1)
    sink.start(stream, os.path.join(scratch_dir, "checkpoint")).awaitTermination()

    expected = decode_payloads(feed)
    assert _rows(sink.snapshots().select(*expected.columns)) == _rows(expected)
    assert [tuple(r) for r in sink.failures().select("url", "status").collect()] == [("u2", 500)]

    # One file per micro-batch: replaying an epoch with its own responses lands nothing twice.
    for epoch, row in enumerate(RESPONSES):
        sink.process(feed.filter(F.col("fetched_at") == F.lit(row[0])), epoch)
    assert _rows(sink.snapshots().select(*expected.columns)) == _rows(expected)
    assert sink.failures().count() == 1
