"""Orders whose lines don't arrive in time, reported from a stream."""

from __future__ import annotations

import datetime as dt

from storewright.sinks.store import TableStore
from storewright.streaming.unfilled import UnfilledOrders, first_days, read_report, start_report

SCHEMA = "order_id long, is_line boolean, batch_date date"


def _day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n)


# Order 1 gets its line on its due date, 2 a day later, 3 never, 4 had it before; 5 lands again after its report; 6 is still open.
BATCHES = {
    0: [(1, False), (2, False), (4, True), (5, False), (None, False)],
    1: [(3, False), (4, False), (4, False)],
    2: [(1, True), (1, True), (None, True)],
    3: [(2, True), (1, False)],
    4: [(5, False)],
    5: [(6, False)],
    6: [(9, True)],
}
EXPECTED = [(2, _day(0), _day(2)), (3, _day(1), _day(3)), (5, _day(0), _day(2))]


def _run(spark, folder, days):
    for n in days:
        rows = [(o, line, _day(n)) for o, line in BATCHES[n]]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/arrivals")
    arrivals = spark.readStream.schema(SCHEMA).parquet(f"{folder}/arrivals")
    start_report(arrivals, f"{folder}/report", f"{folder}/checkpoint").awaitTermination()
    return sorted(map(tuple, read_report(spark, f"{folder}/report").collect()))


def test_reports_are_the_same_in_one_go_and_over_restarts(spark, scratch_dir):
    assert _run(spark, f"{scratch_dir}/whole", range(7)) == EXPECTED
    assert _run(spark, f"{scratch_dir}/cut", range(2)) == []
    assert _run(spark, f"{scratch_dir}/cut", range(2, 4)) == EXPECTED
    assert _run(spark, f"{scratch_dir}/cut", range(4, 7)) == EXPECTED


def test_a_repeated_micro_batch_reports_no_order_twice(spark, scratch_dir):
    target = UnfilledOrders(TableStore(spark, scratch_dir), 2)
    rows = [(1, False, _day(0)), (2, False, _day(1)), (2, True, _day(3)), (None, True, _day(3))]
    batch = first_days(spark.createDataFrame(rows, SCHEMA))
    assert "Python" not in batch._jdf.queryExecution().executedPlan().toString()
    for epoch in (0, 0, 1):
        target.process(batch, epoch)
    assert sorted(map(tuple, read_report(spark, scratch_dir).collect())) == [(1, _day(0), _day(2))]
