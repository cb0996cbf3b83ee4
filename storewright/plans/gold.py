"""Gold marts over the silver tables.

Every mart counts expired versions of the history inputs by default;
``current_only=True`` keeps only active versions of every history input before
joining.  Facts are aggregated to the
join key before they meet a dimension, so fact rows never multiply one
another and no join shuffles raw fact rows more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.functions.numbers import default_zero, line_amount, round_metric, round_money
from storewright.functions.times import day_start
from storewright.operators.history import current, valid_at

SALES_COLUMNS = (
    "order_date", "category_id", "category_name", "product_id", "product_name",
    "total_units_sold", "total_sales", "unique_customers",
)


def _maybe_current(df: DataFrame, current_only: bool) -> DataFrame:
    return current(df) if current_only else df


def _sales_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units and exact amount per order day, product and customer."""
    o = orders.select("order_id", "order_date", "customer_id")
    i = items.select("order_id", "product_id", "quantity", line_amount("price", "quantity").alias("amount"))
    return (
        i.join(o, "order_id")
        .groupBy("order_date", "product_id", "customer_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    )


def _named_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    p = products.select("product_id", F.col("name").alias("product_name"), "category_id")
    c = categories.select("category_id", F.col("name").alias("category_name"))
    return p.join(c, "category_id")


def sales_lines(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Sale facts joined to their order, product and category (inner joins).

    ``orders`` and ``items`` are the versions to count; NULL keys never match.
    Items meet orders on ``order_id`` and are summed per (order day, product,
    customer) before the product and category lookups join, so a best-selling
    product reaches that join as one row per day and buyer, not one per line.
    Every consumer sums ``quantity`` and ``amount`` and counts distinct
    ``customer_id``, which these partial rows preserve exactly.
    """
    return _sales_facts(orders, items).join(_named_products(products, categories), "product_id")


def daily_sales(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """The sales mart from the versions to count.

    Sales are summed and buyers counted per day and product before the names
    join, so no task groups by names or holds one for each buyer.  Where the
    lookups repeat a product, its sales count once for each repeat.
    """
    per_product = (
        _sales_facts(orders, items)
        .groupBy("order_date", "product_id")
        .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"), F.count("customer_id").alias("unique_customers"))
    )
    named = _named_products(products, categories)
    named = named.groupBy(*named.columns).agg(F.count(F.lit(1)).alias("repeats"))
    return (
        per_product.join(named, "product_id")
        .withColumn("total_units_sold", F.col("quantity") * F.col("repeats"))
        .withColumn("total_sales", round_money(F.col("amount") * F.col("repeats")))
        .select(*SALES_COLUMNS)
    )


def sales_summary(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    current_only: bool = False,
) -> DataFrame:
    """Units, sales and distinct buyers per day, category and product.

    Only active order versions take part; item versions are all counted
    unless ``current_only``.
    """
    return daily_sales(current(orders), _maybe_current(items, current_only), products, categories)


def sales_summary_as_of(orders, items, products, categories, instant) -> DataFrame:
    """The sales mart from the order and item versions valid at ``instant``."""
    return daily_sales(valid_at(orders, instant), valid_at(items, instant), products, categories)


def customer_engagement(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of,
    current_only: bool = False,
) -> DataFrame:
    """Orders, spend, recency and average order value per active customer.

    Items are summed per order, carried onto each order version, and summed
    per customer before meeting the customer table: the same totals as
    joining customer, order and item rows, without the fan-out, and a hot
    customer (guest checkout) is pre-aggregated map-side.
    """
    o = _maybe_current(orders, current_only)
    i = _maybe_current(items, current_only)
    per_order = i.groupBy("order_id").agg(F.sum(line_amount("price", "quantity")).alias("amount"))
    per_customer = (
        o.select("order_id", "customer_id", "order_date")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("amount").alias("spent"),
            F.max("order_date").alias("last_date"),
        )
    )
    people = current(customers).select("customer_id", F.col("name").alias("customer_name")).distinct()
    as_of_date = F.lit(as_of).cast("date")
    joined = people.join(per_customer, "customer_id", "left")
    total_orders = default_zero("total_orders")
    return joined.select(
        "customer_id",
        "customer_name",
        total_orders.cast("bigint").alias("total_orders"),
        round_money("spent").alias("total_spent"),
        day_start("last_date").alias("last_order_date"),
        F.datediff(as_of_date, F.col("last_date")).cast("bigint").alias("days_since_last_order"),
        F.try_divide(F.col("spent").cast("double"), F.nullif(total_orders, F.lit(0)).cast("double")).alias(
            "avg_order_value"
        ),
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Units and exact revenue per product."""
    return items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(line_amount("price", "quantity")).alias("revenue"),
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Rating sum and count, text count and positive/negative counts per product."""
    return reviews.groupBy("product_id").agg(
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.count("review_text").alias("texts"),
        F.count(F.when(F.col("rating") >= 4, 1)).alias("positive"),
        F.count(F.when(F.col("rating") <= 2, 1)).alias("negative"),
    )


def product_performance(
    products: DataFrame,
    categories: DataFrame,
    bridge: DataFrame,
    suppliers: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    current_only: bool = False,
) -> DataFrame:
    """Sales and review metrics per unquarantined product and bridge version.

    Each supplier row of a product repeats the product's full sales.
    """
    p = products.filter(~F.col("is_quarantined")).select(
        "product_id", F.col("name").alias("product_name"), "category_id"
    )
    c = categories.select("category_id", F.col("name").alias("category_name"))
    b = _maybe_current(bridge, current_only).select("product_id", "supplier_id")
    s = suppliers.select("supplier_id", "supplier_name")
    it = item_totals(_maybe_current(items, current_only))
    rv = review_totals(_maybe_current(reviews, current_only)).select(
        "product_id", (F.col("rating_sum") / F.col("rating_n")).alias("avg_rating_raw"), "texts"
    )
    joined = (
        p.join(c, "category_id", "left")
        .join(b, "product_id", "left")
        .join(s, "supplier_id", "left")
        .join(it, "product_id", "left")
        .join(rv, "product_id", "left")
    )
    return joined.select(
        "product_id",
        "product_name",
        "category_id",
        "category_name",
        "supplier_id",
        "supplier_name",
        default_zero("units").cast("bigint").alias("total_units_sold"),
        default_zero(round_money("revenue")).cast("double").alias("total_revenue"),
        default_zero(round_metric("avg_rating_raw", 1)).cast("double").alias("avg_rating"),
        default_zero("texts").cast("bigint").alias("total_reviews"),
    )


def supplier_analysis(
    suppliers: DataFrame,
    bridge: DataFrame,
    items: DataFrame,
    current_only: bool = False,
) -> DataFrame:
    """Products supplied, units and revenue per unquarantined supplier.

    Items are summed per product first, then credited to every bridge row of
    the product: each supplier receives all of the product's sales.
    """
    b = _maybe_current(bridge, current_only).select("supplier_id", "product_id")
    it = item_totals(_maybe_current(items, current_only))
    per_supplier = (
        b.join(it, "product_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    s = suppliers.filter(~F.col("is_quarantined")).select("supplier_id", "supplier_name")
    return s.join(per_supplier, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        default_zero("products").cast("bigint").alias("total_products_supplied"),
        default_zero("units").cast("bigint").alias("total_units_sold"),
        default_zero(round_money("revenue")).cast("double").alias("total_revenue"),
    )


def customer_reviews_summary(products: DataFrame, reviews: DataFrame, current_only: bool = False) -> DataFrame:
    """Mean rating and review counts per unquarantined product.

    ``total_reviews`` counts reviews with text while the other metrics use
    ratings, so positive plus negative may exceed it; a 3 is neither.
    """
    p = products.filter(~F.col("is_quarantined")).select("product_id", F.col("name").alias("product_name"))
    rv = review_totals(_maybe_current(reviews, current_only))
    return (
        p.join(rv, "product_id", "left")
        .groupBy("product_id", "product_name")
        .agg(
            F.sum("rating_sum").alias("rating_sum"),
            F.sum("rating_n").alias("rating_n"),
            F.sum("texts").alias("texts"),
            F.sum("positive").alias("positive"),
            F.sum("negative").alias("negative"),
        )
        .select(
            "product_id",
            "product_name",
            round_metric(F.try_divide(F.col("rating_sum").cast("double"), F.nullif("rating_n", F.lit(0))), 1).alias(
                "avg_rating"
            ),
            default_zero("texts").cast("bigint").alias("total_reviews"),
            default_zero("positive").cast("bigint").alias("positive_reviews"),
            default_zero("negative").cast("bigint").alias("negative_reviews"),
        )
    )
