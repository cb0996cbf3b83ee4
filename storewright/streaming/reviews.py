"""Review-service responses decoded as they arrive and landed as dated snapshots.

The stream reads recorded responses (``fetched_at``, ``url``, ``status``,
``body``) with their declared schema.  Each micro-batch

* decodes the status-200 responses into typed review rows
  (:func:`storewright.sources.reviews.decode_payloads`) and writes them below
  ``<landing>/snapshot_date=<day>/epoch=<n>/``: one Parquet snapshot folder
  per UTC fetch day, filled by as many micro-batches as that day spans;
* logs every other response (time, url, status) below
  ``<errors>/epoch=<n>/`` instead of decoding it.

Writes replace only the folders of their own epoch (dynamic partition
overwrite), so a restarted query that replays an epoch lands none of its
responses twice; the checkpoint makes sure no epoch is skipped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from storewright.sources.landed import REVIEW_FEED_SCHEMA
from storewright.sources.reviews import OK, decode_payloads

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("rating", T.LongType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("epoch", T.LongType()),
])

ERROR_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("epoch", T.LongType()),
])


def read_responses_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Recorded responses (Parquet files below ``folder``) as a stream."""
    reader = spark.readStream.schema(REVIEW_FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


class ReviewSnapshotSink:
    """``foreachBatch`` target landing decoded reviews per snapshot day and logging failures."""

    def __init__(self, spark: SparkSession, landing: str, errors: str):
        self.spark = spark
        self.landing = landing
        self.errors = errors

    def process(self, batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            rows = decode_payloads(batch).withColumn("epoch", F.lit(epoch).cast("long"))
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("snapshot_date", "epoch")
                .parquet(self.landing)
            )
            failed = batch.filter(~F.coalesce(F.col("status") == OK, F.lit(False))).select(
                "fetched_at", "url", "status"
            )
            failed.write.mode("overwrite").parquet(f"{self.errors.rstrip('/')}/epoch={epoch}")
        finally:
            batch.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def snapshots(self) -> DataFrame:
        """Every landed review row with its ``snapshot_date``."""
        try:
            df = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.landing)
        except AnalysisException:
            df = self.spark.createDataFrame([], SNAPSHOT_SCHEMA)
        return df.select("snapshot_date", "id", "customer_id", "product_id", "rating", "review_text", "review_date")

    def failures(self) -> DataFrame:
        """Every logged non-200 response."""
        try:
            return self.spark.read.schema(ERROR_SCHEMA).parquet(self.errors)
        except AnalysisException:
            return self.spark.createDataFrame([], ERROR_SCHEMA)
