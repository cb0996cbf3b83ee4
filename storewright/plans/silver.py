"""Silver tables: type-2 histories and replaced lookups, as DataFrames.

The functions here compute silver results from landed data without writing;
``storewright.plans.warehouse`` persists them and applies only pending batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewright.operators.history import build_history, quarantine_flag
from storewright.sources.landed import (
    bronze_extract,
    read_extract,
    read_review_feed,
    with_batch_time,
)
from storewright.sources.reviews import decode_payloads
from storewright.specs import EXTRACT_SCHEMAS, HISTORIES, LOOKUP_REQUIRED, REVIEW_FIELDS, version_columns


def history_source(bronze: DataFrame, table: str) -> DataFrame:
    """Source rows for a history merge: typed version columns, batch and raw row.

    ``bronze`` is landed rows with ``batch_date`` (for reviews: decoded rows
    with ``snapshot_date``) or with their apply time ``at``.
    """
    if table == "customer_reviews":
        df = bronze.withColumnRenamed("snapshot_date", "batch_date")
        raw = F.struct(*REVIEW_FIELDS)
    else:
        df = bronze
        raw = F.struct(*[f.name for f in EXTRACT_SCHEMAS[table].fields])
    if "at" not in df.columns:  # a batch is applied at its date's load time unless it says when
        df = with_batch_time(df)
    return df.select(*version_columns(table), "at", raw.alias("_raw"))


def bronze_for(spark: SparkSession, root: str, table: str) -> DataFrame:
    if table == "customer_reviews":
        return decode_payloads(read_review_feed(spark, root))
    return read_extract(spark, root, table)


def history(spark: SparkSession, root: str, table: str, null_safe: bool = False) -> DataFrame:
    """History of ``table`` after applying every landed batch in date order."""
    src = history_source(bronze_for(spark, root, table), table)
    return build_history(src, HISTORIES[table], null_safe=null_safe)


def latest_batch(df: DataFrame, date_col: str = "batch_date") -> DataFrame:
    """Rows of the newest batch only (a scalar subquery, no join)."""
    newest = df.select(F.max(date_col)).scalar()
    return df.filter(F.col(date_col) == newest)


def lookup_from_bronze(bronze: DataFrame, table: str) -> DataFrame:
    """Replaced lookup: rows of the latest full extract plus ``is_quarantined``."""
    rows = latest_batch(bronze)
    cols = [f.name for f in EXTRACT_SCHEMAS[table].fields]
    return bronze_extract(rows, table).select(
        *cols, quarantine_flag(LOOKUP_REQUIRED[table]).alias("is_quarantined")
    )


def lookup(spark: SparkSession, root: str, table: str) -> DataFrame:
    return lookup_from_bronze(read_extract(spark, root, table), table)


class Silver:
    """Lazily built silver tables of one landing export, shared by many marts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def history(self, table: str) -> DataFrame:
        return self._get(table, lambda: history(self.spark, self.root, table))

    def lookup(self, table: str) -> DataFrame:
        return self._get(table, lambda: lookup(self.spark, self.root, table))

    @property
    def customers(self) -> DataFrame:
        return self.history("customers")

    @property
    def orders(self) -> DataFrame:
        return self.history("orders")

    @property
    def order_items(self) -> DataFrame:
        return self.history("order_items")

    @property
    def product_suppliers(self) -> DataFrame:
        return self.history("product_suppliers")

    @property
    def customer_reviews(self) -> DataFrame:
        return self.history("customer_reviews")

    @property
    def products(self) -> DataFrame:
        return self.lookup("products")

    @property
    def categories(self) -> DataFrame:
        return self.lookup("categories")

    @property
    def suppliers(self) -> DataFrame:
        return self.lookup("suppliers")
