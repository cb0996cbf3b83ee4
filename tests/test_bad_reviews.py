"""Review pages followed as a stream, and the alerts for bad reviews.  All pages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from storewright.sinks.store import TableStore
from storewright.sources.page_stream import PageStreamReader, read_pages_stream
from storewright.streaming.bad_reviews import BadReviewAlerts


def _day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n)


def _page(folder, number, day, *reviews):
    """A page of (id, product, rating), answered at noon of the day."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{number}.json")
    with open(path, "w") as f:
        json.dump([{"id": i, "product_id": p, "rating": r} for i, p, r in reviews], f)
    at = dt.datetime.combine(_day(day), dt.time(12), dt.timezone.utc).timestamp()
    os.utime(path, (at, at))


def test_last_page_is_found_from_any_known_one(scratch_dir):
    for n in range(1, 12):
        _page(scratch_dir, n, 0)
        reader = PageStreamReader([f"file://{scratch_dir}/{{page}}.json"], 5)
        assert {reader._last_page(reader.services[0], known) for known in range(n + 1)} == {n}


def test_a_restart_fetches_no_page_twice(spark, scratch_dir):
    folder = f"{scratch_dir}/pages"

    def run():
        stream = read_pages_stream(spark, [f"file://{folder}/{{page}}.json"]).writeStream.format("parquet")
        stream.option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start(f"{scratch_dir}/out").awaitTermination()
        found = spark.read.parquet(f"{scratch_dir}/out").selectExpr("url", "body", "to_date(fetched_at) as day").collect()
        return sorted((int(r.url.split("/")[-1][:-5]), json.loads(r.body)[0]["id"], r.day) for r in found)

    for n in range(1, 24):
        _page(folder, n, n, (f"r{n}", 1, 5))
    expected = [(n, f"r{n}", _day(n)) for n in range(1, 24)]
    assert run() == expected
    for n in range(1, 24):
        _page(folder, n, n, ("fetched again", 1, 5))
    _page(folder, 24, 24, ("r24", 1, 5))
    assert run() == run() == [*expected, (24, "r24", _day(24))]


def test_alerts_dont_depend_on_how_the_stream_is_cut(spark, scratch_dir):
    pages = [
        ("a", 1, 0, ("1", 7, 2), ("2", 7, 1), ("3", 7, 5), (None, 7, 1), ("4", None, 1), ("5", 7, None)),
        ("b", 1, 5, ("6", 8, 1), ("7", 8, 0), ("8", 8, -1), ("8", 8, 1)),
        ("a", 2, 6, ("1", 7, 5), ("2", 7, 1), ("3", 7, 2)),  # the third within seven days; an edit takes nothing back
        ("a", 3, 7, ("3", 7, 1), ("9", 7, 1)),  # the first two are too old by now
        ("b", 2, 1, ("6", 8, 1), ("10", 8, 2)),  # an earlier day turns up late
    ]
    expected = [(7, _day(6), 3), (8, _day(5), 4)]
    for name, cuts in {"whole": [5], "cut": [1, 3, 4, 5]}.items():
        folder = f"{scratch_dir}/{name}"
        watch, done, new = BadReviewAlerts(TableStore(spark, f"{folder}/store")), 0, []
        for epoch, cut in enumerate(cuts):
            for service, number, day, *reviews in pages[done:cut]:
                _page(f"{folder}/{service}", number, day, *reviews)
            services = [f"file://{folder}/{s}/{{page}}.json" for s in "ab"]
            watch.start(read_pages_stream(spark, services), f"{folder}/checkpoint").awaitTermination()
            new += [r[:2] for r in watch.alerts(epoch).collect()]
            done = cut
        assert sorted(map(tuple, watch.alerts().collect())) == expected
        assert sorted(new) == [e[:2] for e in expected]
