"""Customer geography and order analytics over a shop export.

Inputs are the customer table (``customer_id, customer_fname, customer_lname,
customer_street, customer_city, ...``) and the order table (``order_id,
order_customer_id, order_status, ...``).  Text compares exactly: case, spaces
and Unicode matter, and a null city is a group of its own.

Every aggregation here is a hash aggregate with a map-side partial step, so a
city or customer holding a large share of the rows is combined before the
shuffle instead of landing whole on one reducer.  Top-k reports sort only the
aggregated keys (``TakeOrderedAndProject``), never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CITY = "customer_city"


def _ranked(df: DataFrame, order, n: int) -> DataFrame:
    """Keep the first ``n`` rows in ``order`` and number them from 1.

    The limit runs first as a distributed top-k; the window then sees at most
    ``n`` rows, so its single partition is bounded by ``n``.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def customers_per_city(customers: DataFrame) -> DataFrame:
    """Customer rows per exact city value; null city is one group."""
    return customers.groupBy(CITY).agg(F.count(F.lit(1)).alias("count"))


def top_cities(customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with most customers, ties to the smaller name, null last."""
    order = [F.desc("count"), F.asc_nulls_last(CITY)]
    return _ranked(customers_per_city(customers), order, n).select("rank", CITY, "count")


def where_full_name(customers: DataFrame, first: str, last: str) -> DataFrame:
    """Customers whose first and last names equal the given ones exactly."""
    return customers.filter(
        (F.col("customer_fname") == F.lit(first)) & (F.col("customer_lname") == F.lit(last))
    )


def count_named(customers: DataFrame, first: str, last: str) -> DataFrame:
    """One row: how many customers carry the full name ``first last``."""
    return where_full_name(customers, first, last).agg(F.count(F.lit(1)).alias("customers"))


def with_street_suffix(customers: DataFrame, suffix: str) -> DataFrame:
    """Customers whose street ends exactly (case-sensitively) with ``suffix``."""
    return customers.filter(F.col("customer_street").endswith(F.lit(suffix)))


def count_cities_with_suffix(customers: DataFrame, suffix: str) -> DataFrame:
    """One row: distinct cities with a matching street; a null city counts once."""
    cities = with_street_suffix(customers, suffix).select(CITY).distinct()
    return cities.agg(F.count(F.lit(1)).alias("cities"))


def modal_city(customers: DataFrame, first: str, last: str) -> DataFrame:
    """City holding most customers of one full name, with that count.

    Ties go to the smaller city name, the null city after named ones; no rows
    when nobody carries the name.
    """
    counts = customers_per_city(where_full_name(customers, first, last))
    return counts.orderBy(F.desc("count"), F.asc_nulls_last(CITY)).limit(1)


def orders_per_customer(customers: DataFrame, orders: DataFrame, status: str) -> DataFrame:
    """Orders with exactly ``status`` per known customer, with stored names.

    Orders are pre-aggregated per customer id before the join, so the join
    sees one row per customer however many orders a heavy customer placed.
    Null and dangling customer ids drop out at the inner join.
    """
    per_id = (
        orders.filter(F.col("order_status") == F.lit(status))
        .groupBy(F.col("order_customer_id").alias("customer_id"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    names = customers.select("customer_id", "customer_fname", "customer_lname")
    return names.join(per_id, "customer_id", "inner")


def cancelled_orders_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cancelled order count for every customer with at least one."""
    return orders_per_customer(customers, orders, "CANCELED").select(
        "customer_id", "customer_fname", "customer_lname", F.col("orders").alias("cancelled")
    )


def top_customers(
    customers: DataFrame, orders: DataFrame, status: str = "CANCELED", n: int = 5
) -> DataFrame:
    """The ``n`` customers with most orders of ``status``, ties to the smaller id."""
    counts = orders_per_customer(customers, orders, status).withColumnRenamed("orders", "cancelled")
    order = [F.desc("cancelled"), F.asc("customer_id")]
    return _ranked(counts, order, n).select(
        "rank", "customer_id", "customer_fname", "customer_lname", "cancelled"
    )


def customer_summary(
    customers: DataFrame,
    orders: DataFrame,
    first: str = "Ada",
    last: str = "Reed",
    suffix: str = "Plaza",
) -> DataFrame:
    """One summary row of the customer-geography report.

    ``customers``, ``cities`` (null counted once), ``named`` (exact full name),
    ``plaza_cities`` (cities with a street ending in ``suffix``), ``named_city``
    (modal city of the name) and ``top_canceller`` (customer id with most
    cancelled orders).  Customers are grouped by city once; every measure but
    the last is derived from that small per-city table.  The partial results
    are single rows, stacked with a union and folded by one global aggregate
    (no cross join).
    """
    per_city = customers.groupBy(CITY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(
            (F.col("customer_fname") == F.lit(first)) & (F.col("customer_lname") == F.lit(last))
        ).alias("named"),
        F.max(F.col("customer_street").endswith(F.lit(suffix))).alias("has_suffix"),
    )
    totals = per_city.agg(
        F.sum("n").alias("customers"),
        F.count(F.lit(1)).alias("cities"),
        F.sum("named").alias("named"),
        F.count_if(F.col("has_suffix")).alias("plaza_cities"),
    ).select(
        "customers", "cities", "named", "plaza_cities",
        F.lit(None).cast("string").alias("named_city"),
        F.lit(None).cast("long").alias("top_canceller"),
    )
    named_city = (
        per_city.filter(F.col("named") > 0)
        .orderBy(F.desc("named"), F.asc_nulls_last(CITY))
        .limit(1)
        .select(
            F.lit(None).cast("long").alias("customers"),
            F.lit(None).cast("long").alias("cities"),
            F.lit(None).cast("long").alias("named"),
            F.lit(None).cast("long").alias("plaza_cities"),
            F.col(CITY).alias("named_city"),
            F.lit(None).cast("long").alias("top_canceller"),
        )
    )
    canceller = top_customers(customers, orders, "CANCELED", 1).select(
        F.lit(None).cast("long").alias("customers"),
        F.lit(None).cast("long").alias("cities"),
        F.lit(None).cast("long").alias("named"),
        F.lit(None).cast("long").alias("plaza_cities"),
        F.lit(None).cast("string").alias("named_city"),
        F.col("customer_id").alias("top_canceller"),
    )
    stacked = totals.unionByName(named_city).unionByName(canceller)
    return stacked.agg(
        F.coalesce(F.max("customers"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.max("cities"), F.lit(0)).cast("long").alias("cities"),
        F.coalesce(F.max("named"), F.lit(0)).cast("long").alias("named"),
        F.coalesce(F.max("plaza_cities"), F.lit(0)).cast("long").alias("plaza_cities"),
        F.max("named_city").alias("named_city"),
        F.max("top_canceller").alias("top_canceller"),
    )


def cancellation_rate_per_city(
    customers: DataFrame, orders: DataFrame, status: str = "CANCELED"
) -> DataFrame:
    """Per customer city: matched ``orders``, ``cancelled`` ones and their ``rate``.

    Orders are folded to one row per customer id before the join, and the
    per-city totals are partial aggregates, so a city holding a third of the
    customers is combined map-side.
    """
    per_customer = orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == F.lit(status)).alias("cancelled"),
    )
    located = customers.select("customer_id", CITY).join(per_customer, "customer_id", "inner")
    per_city = located.groupBy(CITY).agg(
        F.sum("orders").alias("orders"), F.sum("cancelled").alias("cancelled")
    )
    return per_city.select(
        CITY, "orders", "cancelled",
        F.try_divide(F.col("cancelled").cast("double"), F.col("orders")).alias("rate"),
    )


def customer_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """How many customers order again, by the month of their first order.

    One row per ``cohort`` (first day of that month) and ``months_later`` with at
    least one order: ``customers`` who ordered then, ``cohort_size`` and their
    ``share``. Orders of unknown customers are left out. A customer's orders are
    folded to the set of their months before anything is shuffled.
    """
    month = F.trunc(F.to_date("order_date"), "month")
    active = orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(F.collect_set(month).alias("months"))
    known = active.join(customers.select("customer_id"), "customer_id", "left_semi")
    visits = known.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counts = visits.groupBy("cohort", later).agg(F.count(F.lit(1)).alias("customers"))
    # Everyone orders in the first month, so the largest count is the cohort's size.
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("customers") / F.col("cohort_size"))
