"""Data-quality, change and reporting jobs over landed and silver data.

Each function takes DataFrames and returns a DataFrame; nothing here reads
files or collects rows to the driver.  Reports over per-key histories use
equi-joins on (key, instant) instead of windows, so a key with many versions
never has to sit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewright.functions.numbers import exact_money, line_amount, round_money
from storewright.functions.times import parse_instant, utc_date
from storewright.operators.history import current
from storewright.sources.reviews import OK, RAW_REVIEW

FIRST_LOAD_DATE = "2025-01-01"
LOAD_HOUR = 5


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- changes

def version_changes(history: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Each closed version next to the version that replaced it.

    The successor of a closed version ``v`` is the version of the same key
    starting at ``v``'s end.  Rows with any NULL key part are left out.
    Returns the keys, ``changed_at`` and ``old_<c>``/``new_<c>`` per value column.
    """
    keyed = reduce(lambda acc, k: acc.filter(F.col(k).isNotNull()), keys, history)
    old = keyed.filter(F.col("effective_end_date").isNotNull()).select(
        *keys,
        F.col("effective_end_date").alias("changed_at"),
        *[F.col(c).alias(f"old_{c}") for c in value_cols],
    )
    new = keyed.select(
        *keys,
        F.col("effective_start_date").alias("changed_at"),
        *[F.col(c).alias(f"new_{c}") for c in value_cols],
    )
    return old.join(new, keys + ["changed_at"], "inner")


def order_change_log(orders: DataFrame) -> DataFrame:
    ch = version_changes(orders, ["order_id"], ["total_amount", "customer_id"])
    return ch.select(
        "order_id", "changed_at", "old_total_amount", "new_total_amount", "old_customer_id", "new_customer_id"
    )


def supply_price_changes(bridge: DataFrame) -> DataFrame:
    ch = version_changes(bridge, ["supplier_id", "product_id"], ["supply_price"])
    old, new = F.col("old_supply_price"), F.col("new_supply_price")
    return ch.select(
        "supplier_id",
        "product_id",
        "changed_at",
        old.alias("old_price"),
        new.alias("new_price"),
        F.try_divide(new - old, F.nullif(old, F.lit(0.0))).__mul__(F.lit(100.0)).alias("pct_change"),
    )


# ---------------------------------------------------------------- sales

def monthly_category_sales(lines: DataFrame) -> DataFrame:
    """Units, exact sales and distinct buyers per month and category, from joined sale lines."""
    return (
        lines.groupBy(F.trunc("order_date", "month").alias("month"), "category_id", "category_name")
        .agg(
            F.sum("quantity").alias("total_units_sold"),
            round_money(F.sum("amount")).alias("total_sales"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


def top_products_by_category(lines: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` products by exact revenue in each category.

    The rank filter sits right on a ``row_number`` window, which Spark turns
    into a per-partition group limit before the shuffle, so each category
    moves at most ``top`` rows per map task.
    """
    revenue = lines.groupBy("category_id", "category_name", "product_id", "product_name").agg(
        F.sum("amount").alias("rev")
    )
    w = Window.partitionBy("category_id", "category_name").orderBy(
        F.col("rev").desc_nulls_last(), F.col("product_id").asc_nulls_last()
    )
    return (
        revenue.withColumn("product_rank", F.row_number().over(w))
        .filter(F.col("product_rank") <= top)
        .select(
            "category_id", "category_name", "product_rank", "product_id", "product_name",
            round_money("rev").alias("revenue"),
        )
    )


def approx_daily_unique_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per order day (mergeable, fixed-size state)."""
    return lines.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


# ---------------------------------------------------------------- orders vs lines

def order_line_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Active orders with the exact total of their active lines.

    Only orders with at least one active line; ``line_total`` is NULL when
    every line price is NULL.
    """
    per_order = (
        current(items)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(line_amount("price", "quantity")).alias("line_total"))
    )
    o = current(orders).filter(F.col("order_id").isNotNull()).select("order_id", "order_date", "total_amount")
    return o.join(per_order, "order_id", "inner")


def order_total_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    t = order_line_totals(orders, items)
    stated = exact_money("total_amount")
    return t.filter(F.col("total_amount").isNotNull() & F.col("line_total").isNotNull() & (stated != F.col("line_total"))).select(
        "order_id",
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("line_total").cast("double").alias("line_total"),
        (stated - F.col("line_total")).cast("double").alias("difference"),
    )


def approx_order_value_quantiles(orders: DataFrame, items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of order value per month (Greenwald-Khanna summaries).

    The rank error is at most n / ``accuracy``.
    """
    t = order_line_totals(orders, items).filter(
        F.col("line_total").isNotNull() & F.col("order_date").isNotNull()
    )
    q = F.percentile_approx(F.col("line_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        t.groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "month", "orders",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def approx_top_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of active order lines, with their share.

    Counting per product combines map-side, so the shuffle carries one row
    per product and map task whatever the skew; the shares are exact, which
    is within any stated tolerance.  Their total is a subquery over the same
    counts, which Spark shuffles once for both.
    """
    lines = current(items).filter(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("product_id", (F.col("n") / total).alias("est_share")).filter(F.col("est_share") >= min_share)


# ---------------------------------------------------------------- orphans

def _exists_marker(keys: DataFrame, name: str, flag: str) -> DataFrame:
    return keys.filter(F.col(name).isNotNull()).select(name).distinct().withColumn(flag, F.lit(True))


def orphan_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    known_orders = _exists_marker(orders, "order_id", "_has_order")
    known_products = _exists_marker(products, "product_id", "_has_product")
    lines = current(items).select("order_item_id", "order_id", "product_id")
    j = lines.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    no_order = F.col("_has_order").isNull()
    no_product = F.col("_has_product").isNull()
    missing = (
        F.when(no_order & no_product, "both").when(no_order, "order").when(no_product, "product")
    )
    return j.filter(no_order | no_product).select("order_item_id", "order_id", "product_id", missing.alias("missing"))


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    known = customers.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return current(orders).join(known, "customer_id", "left_anti").select("order_id", "customer_id", "order_date")


def unsold_products(products: DataFrame, items: DataFrame) -> DataFrame:
    sold = current(items).filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    return (
        products.filter(~F.col("is_quarantined"))
        .join(sold, "product_id", "left_anti")
        .select("product_id", F.col("name").alias("product_name"), "category_id")
    )


def unsupplied_products(products: DataFrame, bridge: DataFrame, suppliers: DataFrame) -> DataFrame:
    known = _exists_marker(suppliers, "supplier_id", "_known")
    links = (
        current(bridge)
        .filter(F.col("product_id").isNotNull())
        .join(known, "supplier_id", "left")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("bridge_rows"),
            F.count(F.col("_known")).alias("known_links"),
        )
    )
    return (
        products.filter(~F.col("is_quarantined"))
        .join(links, "product_id", "left")
        .filter(F.coalesce(F.col("known_links"), F.lit(0)) == 0)
        .select(
            "product_id",
            F.col("name").alias("product_name"),
            F.coalesce(F.col("bridge_rows"), F.lit(0)).cast("bigint").alias("bridge_rows"),
        )
    )


# ---------------------------------------------------------------- landing checks

def change_text_counts(landed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table and batch: rows, NULL change times and unparseable change times.

    ``landed`` maps a table name to its landed rows (with ``batch_date``) and
    the name of its change-time column.
    """
    frames = []
    for table, (df, col) in landed.items():
        s = F.col(col)
        frames.append(
            df.groupBy(F.lit(table).alias("table_name"), "batch_date").agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(s.isNull()).alias("null_times"),
                F.count_if(s.isNotNull() & parse_instant(s).isNull()).alias("unparseable_times"),
            )
        )
    return _union_all(frames)


def duplicate_rows(landed: dict[str, tuple[DataFrame, list[str], list[str]]]) -> DataFrame:
    """Per table and batch: exact repeat rows and keys landed with several different rows.

    ``landed`` maps a table name to (rows with ``batch_date``, row columns,
    key columns).  Grouping on every column treats NULL as equal to NULL.
    """
    frames = []
    for table, (df, cols, keys) in landed.items():
        distinct = df.groupBy("batch_date", *cols).agg(F.count(F.lit(1)).alias("n"))
        repeats = distinct.groupBy("batch_date").agg(F.sum(F.col("n") - 1).alias("repeated_rows"))
        keyed = reduce(lambda acc, k: acc.filter(F.col(k).isNotNull()), keys, distinct)
        conflicts = (
            keyed.groupBy("batch_date", *keys)
            .agg(F.count(F.lit(1)).alias("variants"))
            .filter(F.col("variants") >= 2)
            .groupBy("batch_date")
            .agg(F.count(F.lit(1)).alias("conflicting_keys"))
        )
        frames.append(
            repeats.join(conflicts, "batch_date", "left").select(
                F.lit(table).alias("table_name"),
                "batch_date",
                F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
                F.coalesce("conflicting_keys", F.lit(0)).cast("bigint").alias("conflicting_keys"),
            )
        )
    return _union_all(frames)


def due_load_date(change_time) -> "F.Column":
    """Date of the first daily load strictly after a change time, never before the first load."""
    t = F.col(change_time) if isinstance(change_time, str) else change_time
    d = F.to_date(t)
    load_that_day = F.timestamp_add("HOUR", F.lit(LOAD_HOUR), d.cast("timestamp"))
    due = F.when(t < load_that_day, d).otherwise(F.date_add(d, 1))
    return F.greatest(due, F.lit(FIRST_LOAD_DATE).cast("date"))


def late_arrivals(landed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows whose batch is later than the first load after their change time.

    ``landed`` maps a table name to (rows with ``batch_date`` and
    ``source_file``, key column).
    """
    frames = []
    for table, (df, key) in landed.items():
        t = parse_instant("updated_at")
        frames.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.col(key).alias("row_key"),
                "source_file",
                t.alias("change_time"),
                "batch_date",
            )
            .filter(F.col("change_time").isNotNull())
            .withColumn("days_late", F.datediff("batch_date", due_load_date("change_time")).cast("bigint"))
            .filter(F.col("days_late") > 0)
            .drop("batch_date")
        )
    return _union_all(frames)


def quarantine_report(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Rows missing each required column, per table; only non-zero counts."""
    frames = []
    for table, (df, required) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        stack = F.expr(
            "stack({n}, {pairs}) as (missing_column, row_count)".format(
                n=len(required), pairs=", ".join(f"'{c}', `{c}`" for c in required)
            )
        )
        frames.append(counts.select(F.lit(table).alias("table_name"), stack))
    return _union_all(frames).filter(F.col("row_count") > 0)


def history_consistency(histories: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Shape checks per history table: keys, versions, active versions per key, NULL keys, flags.

    One grouping by key (NULL-key rows fall into their own groups), then one
    global aggregate over the per-key counts.
    """
    frames = []
    for table, (df, keys) in histories.items():
        present = reduce(lambda a, k: a & F.col(k).isNotNull(), keys, F.lit(True))
        bad_flag = (F.col("is_active") & F.col("effective_end_date").isNotNull()) | (
            ~F.col("is_active") & F.col("effective_end_date").isNull()
        )
        per_key = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("v"),
            F.count_if("is_active").alias("a"),
            F.count_if(bad_flag).alias("b"),
        ).withColumn("p", present)
        p = F.col("p")
        frames.append(
            per_key.agg(
                F.lit(table).alias("table_name"),
                F.count_if(p).cast("bigint").alias("keys"),
                F.coalesce(F.sum(F.when(p, F.col("v"))), F.lit(0)).cast("bigint").alias("versions"),
                F.coalesce(F.max(F.when(p, F.col("v"))), F.lit(0)).cast("bigint").alias("max_versions"),
                F.count_if(p & (F.col("a") > 1)).cast("bigint").alias("multi_active_keys"),
                F.coalesce(F.sum(F.when(~p, F.col("v"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
                F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("open_closed"),
            )
        )
    return _union_all(frames)


def silver_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Total, active and quarantined rows of each silver table (NULL where a column is absent)."""
    frames = []
    for name, df in tables.items():
        active = F.count_if("is_active") if "is_active" in df.columns else F.lit(None)
        quarantined = F.count_if("is_quarantined") if "is_quarantined" in df.columns else F.lit(None)
        frames.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("total_rows"),
                active.cast("bigint").alias("active_rows"),
                quarantined.cast("bigint").alias("quarantined_rows"),
            )
        )
    return _union_all(frames)


# ---------------------------------------------------------------- reviews

def review_feed_failures(feed: DataFrame) -> DataFrame:
    """Per pull day: responses, failures, urls whose last response failed, decoded reviews."""
    day = utc_date("fetched_at").alias("snapshot_date")
    per_day = feed.groupBy(day).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") != OK).alias("failed"),
        F.sum(F.when(F.col("status") == OK, F.size(F.from_json("body", RAW_REVIEW)))).alias("reviews"),
    )
    last = (
        feed.groupBy(utc_date("fetched_at").alias("snapshot_date"), "url")
        .agg(F.max_by("status", "fetched_at").alias("last_status"))
        .groupBy("snapshot_date")
        .agg(F.count_if(F.col("last_status") != OK).alias("unrecovered"))
    )
    return per_day.join(last, "snapshot_date", "left").select(
        "snapshot_date",
        "responses",
        "failed",
        F.coalesce("unrecovered", F.lit(0)).cast("bigint").alias("unrecovered"),
        F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
    )


def current_reviews(decoded: DataFrame) -> DataFrame:
    """Latest state per review id across daily snapshots, with first and last sighting.

    One aggregation: the greatest (snapshot day, rating, text, ...) struct per
    id, combined map-side, so a much-repeated id costs one row per map task.
    """
    from storewright.functions.times import parse_instant_date

    best = F.max(
        F.struct(
            F.col("snapshot_date").alias("d"),
            F.col("rating").alias("rating"),
            F.col("review_text").alias("review_text"),
            F.col("customer_id").alias("customer_id"),
            F.col("product_id").alias("product_id"),
            F.col("review_date").alias("review_date"),
        )
    )
    g = (
        decoded.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(best.alias("b"), F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"))
    )
    return g.select(
        "id",
        F.col("b.customer_id").alias("customer_id"),
        F.col("b.product_id").alias("product_id"),
        F.col("b.rating").alias("rating"),
        F.col("b.review_text").alias("review_text"),
        parse_instant_date(F.col("b.review_date")).alias("review_date"),
        "first_seen",
        "last_seen",
    )
