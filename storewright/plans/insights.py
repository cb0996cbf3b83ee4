"""Reports on buying behaviour and margins, over the type-2 histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewright.functions.numbers import exact_money, line_amount, round_money
from storewright.functions.times import day_start
from storewright.operators.history import current


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month who ordered in that and in later months."""
    placed = current(orders).filter("customer_id is not null and order_date is not null")
    months = placed.select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    active = months.join(first, "customer_id").groupBy("cohort_month", "order_month").agg(F.count("*").alias("customers"))
    sizes = active.filter("order_month = cohort_month").select("cohort_month", F.col("customers").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "order_month", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


def products_bought_together(items: DataFrame, least: int = 5) -> DataFrame:
    """Pairs of products that at least ``least`` orders hold both, with their lift.

    Products in fewer orders can't be in such a pair and are left out before
    pairs are formed within each order, so their number follows the sizes of
    orders and not the number of orders of a best seller.
    """
    held = current(items).filter("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    n = held.agg(F.count_distinct("order_id")).first()[0]
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders")).filter(F.col("orders") >= least)
    baskets = held.join(orders.select("product_id"), "product_id", "left_semi").groupBy("order_id").agg(
        F.array_sort(F.collect_list("product_id")).alias("products")
    )
    pairs = (
        baskets.filter(F.size("products") > 1)
        .select("products", F.posexplode("products").alias("at", "product_a"))
        .select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")).filter(F.col("orders_together") >= least)
    )
    for side in ("a", "b"):
        pairs = pairs.join(orders.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    lift = F.col("orders_together").cast("double") * F.lit(n) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def supplier_margins(items: DataFrame, orders: DataFrame, product_suppliers: DataFrame) -> DataFrame:
    """Revenue over supply cost of each supplier's products, at the supply price on the day of sale.

    Sales are summed by product and day before they meet the suppliers, as all
    of a day's sales of a product have the same supply price.
    """
    placed = current(orders).filter("order_id is not null").select("order_id", "order_date")
    costable = F.col("quantity").isNotNull() & F.col("price").isNotNull() & F.col("order_date").isNotNull()
    days = (
        current(items).join(placed, "order_id").groupBy("product_id", "order_date").agg(
            F.count("*").alias("sales"), F.count_if(costable).alias("costable"),
            F.sum(F.when(costable, F.col("quantity"))).alias("units"),
            F.sum(F.when(costable, line_amount("price", "quantity"))).alias("amount"),
        )
        .withColumn("day_end", day_start(F.date_add("order_date", 1)))
    )
    versions = product_suppliers.select(
        F.col("supplier_id").alias("by"), F.col("product_id").alias("of"), exact_money("supply_price").alias("supply_price"),
        F.col("effective_start_date").alias("valid_from"), F.col("effective_end_date").alias("valid_to"),
    )
    pairs = product_suppliers.select("supplier_id", "product_id").distinct()
    valid = F.expr("by = supplier_id and of = product_id and valid_from <= day_end and (valid_to is null or valid_to > day_end)")
    sold = pairs.join(days, "product_id", "left").join(versions, valid, "left")
    total = lambda c: F.coalesce(F.sum(F.when(F.col("supply_price").isNotNull(), c)), F.lit(0))
    return (
        sold.groupBy("supplier_id", "product_id").agg(
            total(F.col("units")).alias("units_sold"), total(F.col("amount")).alias("revenue"),
            total(line_amount("supply_price", "units")).alias("supply_cost"),
            F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"), total(F.col("costable")).alias("costed"),
        )
        .select(
            "supplier_id", "product_id", "units_sold", round_money("revenue").alias("revenue"), round_money("supply_cost").alias("supply_cost"),
            round_money(F.col("revenue") - F.col("supply_cost")).alias("margin"), (F.col("sales") - F.col("costed")).alias("uncosted_sales"),
        )
    )
