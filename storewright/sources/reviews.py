"""Decoding review-service responses into typed review rows.

A successful response body is a JSON array of review objects.  Each object is
read with a declared schema whose fields are all text, so a quoted number, a
float or an unknown extra field never voids the page; ids stay text and the
numeric fields become bigint only when they hold an integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.functions.numbers import strict_bigint
from storewright.functions.times import utc_date

# The fields of a review object, all read as text.
RAW_REVIEW = T.ArrayType(
    T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_date", T.StringType()),
    ])
)

OK = 200


def review_rows(objects_col: str = "r") -> list:
    r = F.col(objects_col)
    return [
        r["id"].alias("id"),
        strict_bigint(r["customer_id"]).alias("customer_id"),
        strict_bigint(r["product_id"]).alias("product_id"),
        strict_bigint(r["rating"]).alias("rating"),
        r["review_text"].alias("review_text"),
        r["review_date"].alias("review_date"),
    ]


def decode_payloads(feed: DataFrame) -> DataFrame:
    """One row per review object of every status-200 response.

    Adds ``snapshot_date``, the UTC date the response was fetched.
    """
    return (
        feed.filter(F.col("status") == OK)
        .select(
            utc_date("fetched_at").alias("snapshot_date"),
            F.explode(F.from_json("body", RAW_REVIEW)).alias("r"),
        )
        .select("snapshot_date", *review_rows("r"))
    )


def latest_responses(feed: DataFrame) -> DataFrame:
    """The latest response per (snapshot day, url): a retry supersedes a failure."""
    w = Window.partitionBy("snapshot_date", "url").orderBy(F.col("fetched_at").desc())
    return (
        feed.withColumn("snapshot_date", utc_date("fetched_at"))
        .withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )


def _on_day(feed: DataFrame, day) -> DataFrame:
    start = F.lit(day).cast("date")
    return feed.filter(
        (F.col("fetched_at") >= start.cast("timestamp")) & (F.col("fetched_at") < F.date_add(start, 1).cast("timestamp"))
    )


def _day_responses(feed: DataFrame, day) -> DataFrame:
    """The latest response of each url on one day."""
    return latest_responses(_on_day(feed, day)).drop("snapshot_date")


def failed_responses(feed: DataFrame, day) -> DataFrame:
    """All responses on ``day`` that weren't successful."""
    return _on_day(feed, day).filter(~F.col("status").eqNullSafe(OK))


def missing_pages(feed: DataFrame, day) -> DataFrame:
    """Urls whose latest response on ``day`` failed."""
    return _day_responses(feed, day).filter(~F.col("status").eqNullSafe(OK)).select("url")


def snapshot_reviews(feed: DataFrame, day) -> DataFrame:
    """Review rows of one day's pull: the latest response of each url, if it succeeded."""
    return decode_payloads(_day_responses(feed, day)).drop("snapshot_date")
