"""Report orders whose lines fail to arrive in time, while batches stream in.

The stream's state is the first day of each order and of its lines, two small
numbers that Spark keeps and updates itself.  The clock is the date of the
batches: once those of an order's due date have been read, its time is up.
Each micro-batch stores the first days that it touched, and then reports the
orders that have become due since the one before.  Only first days stored since
those orders landed are read for it, so settled orders are not looked at again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storewright.sinks.store import TableStore

REPORT = "order_id long, landed_date date, due_date date"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FIRST_DAYS, REPORTED = "first_days", "reported"


def first_days(arrivals: DataFrame) -> DataFrame:
    """The days on which each order and its first line ``landed``, as a stream that repeats an order when it has new rows.

    ``latest`` is the day of its newest row.  Rows without an order id are kept
    as one order, as they move the clock on too.
    """
    day = F.unix_date("batch_date")
    return arrivals.filter("batch_date is not null").groupBy(F.col("order_id").cast("long").alias("order_id")).agg(
        F.min(F.when(~F.col("is_line"), day)).alias("landed"), F.min(F.when(F.col("is_line"), day)).alias("line"), F.max(day).alias("latest")
    )


class UnfilledOrders:
    """``foreachBatch`` target for :func:`first_days` that adds the orders without lines to the report in ``store``.

    Both steps of a micro-batch are committed under its number, so a repeated
    one goes on after the last step that was finished.
    """

    def __init__(self, store: TableStore, days: int):
        self.store = store
        self.days = days

    def process(self, batch: DataFrame, epoch: int) -> None:
        stored = {int(c.applied[0]): c.data for c in self.store.commits(FIRST_DAYS)}
        if epoch not in stored:
            stored[epoch] = self.store.replace(FIRST_DAYS, batch, applied=(str(epoch),)).data
        clock = {int(c.applied[0]): int(c.applied[1]) for c in self.store.commits(REPORTED)}
        newest = self.store.spark.read.parquet(stored[epoch]).agg(F.max("latest")).first()[0]
        if epoch in clock or newest is None:
            return
        # Orders that landed after ``settled`` were not due before; no earlier micro-batch can have stored them.
        settled = max(clock.values(), default=-(1 << 31)) - self.days
        newest = max(newest, settled + self.days)
        recent = [path for e, path in stored.items() if e == epoch or clock.get(e, settled) > settled]
        landed = F.col("landed")
        due = (
            self.store.spark.read.schema(batch.schema).parquet(*recent)
            .filter(F.col("order_id").isNotNull() & (landed > settled) & (landed <= newest - self.days))
            .groupBy("order_id").agg(F.min("landed").alias("landed"), F.min("line").alias("line"))
            .filter(F.col("line").isNull() | (F.col("line") > landed + self.days))
        )
        date = F.date_from_unix_date("landed")
        report = due.select("order_id", date.alias("landed_date"), F.date_add(date, self.days).alias("due_date"))
        self.store.replace(REPORTED, report, applied=(str(epoch), str(newest)))


def start_report(arrivals: DataFrame, folder: str, checkpoint: str, days: int = 2) -> StreamingQuery:
    """Report orders without a line by ``days`` days after they landed, each once, in ``folder``.

    ``arrivals`` is a stream of ``order_id``, ``is_line`` (an order line, else an
    order) and ``batch_date``.  Batches come in date order, and those of one date
    in the same micro-batch.  A restart with the same ``folder`` and
    ``checkpoint`` goes on where it stopped.
    """
    spark = arrivals.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    target = UnfilledOrders(TableStore(spark, folder), days)
    writer = first_days(arrivals).writeStream.outputMode("update").foreachBatch(target.process)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """The orders reported so far."""
    parts = [c.data for c in TableStore(spark, folder).commits(REPORTED)]
    return spark.read.schema(REPORT).parquet(*parts) if parts else spark.createDataFrame([], REPORT)
