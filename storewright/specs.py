"""Declarative description of every table the pipeline moves.

One place states, per table: the columns as the source database extracts
them, the key, the columns whose change opens a new history version, the
columns whose NULL quarantines a row, and the storage layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.functions.times import parse_instant, parse_instant_date
from storewright.operators.history import HistorySpec

MONEY = T.DecimalType(10, 2)

# Columns of each extract table as the source database delivers them.
EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("price", MONEY),
        T.StructField("updated_at", T.StringType()),
    ]),
    "categories": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]),
    "orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("total_amount", MONEY),
        T.StructField("updated_at", T.StringType()),
    ]),
    "order_items": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", MONEY),
        T.StructField("updated_at", T.StringType()),
    ]),
    "suppliers": T.StructType([
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]),
    "product_suppliers": T.StructType([
        T.StructField("supplier_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("supply_price", MONEY),
        T.StructField("last_updated", T.StringType()),
    ]),
}

# A review row in bronze: one object of a review-service response, typed.
REVIEW_FIELDS = ("id", "customer_id", "product_id", "rating", "review_text", "review_date")
REVIEW_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("rating", T.LongType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_date", T.StringType()),
])

# Change-time column of each extract table (the incremental watermark).
CHANGE_COLUMN = {
    "customers": "updated_at",
    "orders": "updated_at",
    "order_items": "updated_at",
    "products": "updated_at",
    "categories": "updated_at",
    "product_suppliers": "last_updated",
    "suppliers": "created_at",
}

# Lookup tables replaced by each full extract, and the columns whose NULL
# flags a row.
LOOKUP_REQUIRED = {
    "categories": ("category_id", "name"),
    "products": ("product_id", "name"),
    "suppliers": ("supplier_id", "supplier_name"),
}

HISTORIES: dict[str, HistorySpec] = {
    "customers": HistorySpec(
        name="customers",
        keys=("customer_id",),
        tracked=("name", "email"),
        columns=("customer_id", "name", "email", "updated_at"),
        prefer=("updated_at", "name", "email"),
        required=("customer_id", "email"),
        cluster_by=("customer_id",),
    ),
    "orders": HistorySpec(
        name="orders",
        keys=("order_id",),
        tracked=("total_amount", "customer_id"),
        columns=("order_id", "customer_id", "order_date", "total_amount", "updated_at"),
        prefer=("updated_at", "total_amount", "customer_id"),
        cluster_by=("order_id",),
        partition_by=("order_date",),
    ),
    "order_items": HistorySpec(
        name="order_items",
        keys=("order_item_id",),
        tracked=("quantity", "price"),
        columns=("order_item_id", "order_id", "product_id", "quantity", "price", "updated_at"),
        prefer=("updated_at", "quantity", "price"),
        cluster_by=("order_id", "product_id"),
    ),
    "product_suppliers": HistorySpec(
        name="product_suppliers",
        keys=("supplier_id", "product_id"),
        tracked=("supply_price",),
        columns=("supplier_id", "product_id", "supply_price", "last_updated"),
        prefer=("last_updated", "supply_price"),
        cluster_by=("product_id", "supplier_id"),
    ),
    "customer_reviews": HistorySpec(
        name="customer_reviews",
        keys=("id",),
        tracked=("rating", "review_text"),
        columns=("id", "customer_id", "product_id", "rating", "review_text", "review_date"),
        prefer=("rating", "review_text"),
        cluster_by=("product_id",),
    ),
}


def version_columns(table: str) -> list[Column]:
    """Typed version columns of a history table, from landed (bronze) columns."""
    def money(c: str) -> Column:
        return F.col(c).cast("double").alias(c)

    def parsed(c: str) -> Column:
        return parse_instant(c).alias(c)

    if table == "customers":
        return [F.col("customer_id"), F.col("name"), F.col("email"), parsed("updated_at")]
    if table == "orders":
        return [
            F.col("order_id"),
            F.col("customer_id"),
            parse_instant_date("order_date").alias("order_date"),
            money("total_amount"),
            parsed("updated_at"),
        ]
    if table == "order_items":
        return [
            F.col("order_item_id"),
            F.col("order_id"),
            F.col("product_id"),
            F.col("quantity"),
            money("price"),
            parsed("updated_at"),
        ]
    if table == "product_suppliers":
        return [F.col("supplier_id"), F.col("product_id"), money("supply_price"), parsed("last_updated")]
    if table == "customer_reviews":
        return [
            F.col("id"),
            F.col("customer_id"),
            F.col("product_id"),
            F.col("rating"),
            F.col("review_text"),
            parse_instant_date("review_date").alias("review_date"),
        ]
    raise KeyError(table)
