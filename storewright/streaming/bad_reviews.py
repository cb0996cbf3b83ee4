"""Alerts for products that collect several bad reviews within a week, from the stream of review pages.

The services send all of their reviews each day, so each review has its own
state: the first day on which it was bad.  Only changes of it go on to the
table of days, which has one row for each product and day with new bad reviews.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from storewright.sinks.store import TableStore
from storewright.sources.reviews import decode_payloads
from storewright.streaming.unfilled import STATE_STORE

TABLE = "bad_review_days"
DAYS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("turned_bad", T.LongType()),
    T.StructField("bad_reviews", T.LongType()),
    T.StructField("raised_in", T.LongType()),
])


class _FirstBadDay(StatefulProcessor):
    """Tells when a review is first seen to be bad, and when an earlier day turns up for it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", "day date")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        day = min(row.snapshot_date for row in rows)
        known: dt.date | None = self.first.get()[0] if self.first.exists() else None
        if known is None or day < known:
            self.first.update((day,))
            yield Row(product_id=key[0], day=day, turned_bad=1)
            if known is not None:
                yield Row(product_id=key[0], day=known, turned_bad=-1)

    def close(self) -> None:
        pass


class BadReviewAlerts:
    """Follows review pages and keeps the alerts in ``store``.

    A product has an alert for each day on which a review turned bad, if at
    least ``least`` did so within the ``within`` days that end with it.  A review
    is bad with a rating of ``worst`` or less, and stays so when it is edited.
    Reviews without an id, product or rating don't count.
    """

    def __init__(self, store: TableStore, least: int = 3, within: int = 7, worst: int = 2):
        self.store = store
        self.least = least
        self.within = within
        self.worst = worst

    def _days(self, before: DataFrame, changes: DataFrame, epoch: int) -> DataFrame:
        columns = ["product_id", "day", "turned_bad"]
        changes = changes.select(*columns, F.lit(None).cast("long").alias("raised_in"))
        days = before.select(*columns, "raised_in").unionByName(changes).groupBy("product_id", "day").agg(
            F.sum("turned_bad").alias("turned_bad"), F.min("raised_in").alias("raised_in")
        )
        week = Window.partitionBy("product_id").orderBy(F.unix_date("day")).rangeBetween(1 - self.within, 0)
        raised = F.when(F.col("bad_reviews") >= self.least, F.coalesce("raised_in", F.lit(epoch)))
        return (
            days.filter("turned_bad > 0")
            .withColumn("bad_reviews", F.sum("turned_bad").over(week))
            .withColumn("raised_in", raised)
            .select(DAYS.names)
        )

    def process(self, changes: DataFrame, epoch: int) -> None:
        """Bring the table of days up to date; an epoch that it already has changes nothing."""
        if str(epoch) not in self.store.applied(TABLE):
            self.store.replace(TABLE, self._days(self.store.read(TABLE, DAYS), changes, epoch), applied=(str(epoch),))

    def start(self, responses: DataFrame, checkpoint: str) -> StreamingQuery:
        """Read all pages there are; a start with the same ``checkpoint`` goes on after them."""
        responses.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        bad = decode_payloads(responses).filter(F.col("rating") <= self.worst).filter("id is not null and product_id is not null")
        changes = bad.select("product_id", "id", "snapshot_date").filter("snapshot_date is not null").groupBy("product_id", "id")
        changes = changes.transformWithState(
            _FirstBadDay(), outputStructType="product_id long, day date, turned_bad long", outputMode="Append", timeMode="None"
        )
        writer = changes.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(availableNow=True).start()

    def alerts(self, epoch: int | None = None) -> DataFrame:
        """All alerts, or those that were new in one ``epoch`` of the stream."""
        days = self.store.read(TABLE, DAYS).filter("raised_in is not null")
        days = days if epoch is None else days.filter(F.col("raised_in") == epoch)
        return days.select("product_id", F.col("day").alias("alert_date"), "bad_reviews")
