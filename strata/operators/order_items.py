"""Revenue and quantity measures over order-item records.

Item rows carry ``order_item_id, order_id, product_id, quantity, total_price,
unit_price``.  Every row counts as read (an item exported twice counts twice).
Money is summed exactly as ``decimal(18,2)``; means divide that exact sum, as a
double, by the number of non-null values.

All measures of one key are computed in a single hash aggregate, so the item
table is scanned once and shuffled once, after the map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _money(c: str = "total_price"):
    return F.col(c).cast(MONEY)


def order_measures(items: DataFrame) -> DataFrame:
    """Per order: ``revenue``, ``avg_line_revenue``, ``items`` and ``lines``."""
    per_order = items.groupBy("order_id").agg(
        F.sum(_money()).alias("revenue_exact"),
        F.count("total_price").alias("priced"),
        F.sum(F.col("quantity").cast("long")).alias("items"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_order.select(
        "order_id",
        F.col("revenue_exact").cast(MONEY).alias("revenue"),
        F.try_divide(F.col("revenue_exact").cast("double"), F.col("priced")).alias(
            "avg_line_revenue"
        ),
        "items",
        "lines",
    )


def revenue_per_order(items: DataFrame) -> DataFrame:
    """Exact sum of non-null line totals of each order; null when none."""
    return items.groupBy("order_id").agg(F.sum(_money()).cast(MONEY).alias("revenue"))


def avg_line_revenue_per_order(items: DataFrame) -> DataFrame:
    """Mean non-null line total within each order, as double."""
    return items.groupBy("order_id").agg(
        F.try_divide(F.sum(_money()).cast("double"), F.count("total_price")).alias(
            "avg_line_revenue"
        )
    )


def items_per_order(items: DataFrame) -> DataFrame:
    """Sum of line quantities of each order (not a count of lines)."""
    return items.groupBy("order_id").agg(F.sum(F.col("quantity").cast("long")).alias("items"))


def avg_quantity_per_product(items: DataFrame) -> DataFrame:
    """Mean non-null quantity per order line, by product."""
    return items.groupBy("product_id").agg(
        F.avg(F.col("quantity").cast("double")).alias("avg_quantity")
    )


def revenue_per_customer(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Matched orders and exact item revenue of every customer.

    Items are first folded to one row per order, the order table maps orders
    to customers, and the per-customer totals are finally restricted to known
    customers with a semi join.  Each join therefore sees one row per order or
    per customer, never the raw item rows.
    """
    per_order = items.groupBy("order_id").agg(F.sum(_money()).alias("order_revenue"))
    owners = orders.select("order_id", F.col("order_customer_id").alias("customer_id"))
    per_customer = (
        per_order.join(owners, "order_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_revenue").cast(MONEY).alias("revenue"),
        )
    )
    known = customers.select("customer_id")
    return per_customer.join(known, "customer_id", "left_semi")


def product_measures(items: DataFrame) -> DataFrame:
    """Per product: exact ``revenue``, ``lines`` and summed ``quantity``."""
    return items.groupBy("product_id").agg(
        F.sum(_money()).cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
    )


def revenue_per_day(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact revenue per calendar day of the order and order status.

    Items are summed per order before the join, so each order joins once.
    """
    per_order = items.groupBy("order_id").agg(F.sum(_money()).alias("revenue"))
    days = orders.select("order_id", F.to_date("order_date").alias("day"), "order_status")
    joined = per_order.join(days, "order_id").groupBy("day", "order_status")
    return joined.agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products with the number of orders that have both.

    An order's products are made distinct first; only the few products of one
    order are paired with each other.
    """
    bought = items.select("order_id", "product_id").dropna().distinct()
    a = bought.select("order_id", F.col("product_id").alias("product_a"))
    b = bought.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
