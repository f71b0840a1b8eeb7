"""Customer-geography and order-item jobs over the shop tables.

Each job takes ``(spark, tables_dir)``, reads ``shop_customers``,
``shop_orders`` and ``order_lines`` from Parquet, and returns the report as a
DataFrame.  The SQL constants state the same results for DuckDB over views of
those tables; the tests compare both.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import export_check, order_items, retail
from strata.session import cut_lineage, read_table, work_path
from strata.sources import formats, records

FIRST_NAME = "Ada"
LAST_NAME = "Reed"
STREET_SUFFIX = "Plaza"


def _customers(spark, tables_dir):
    return read_table(spark, tables_dir, "shop_customers")


def _orders(spark, tables_dir):
    return read_table(spark, tables_dir, "shop_orders")


def _items(spark, tables_dir):
    return read_table(spark, tables_dir, "order_lines")


# --------------------------------------------------------------------------- customers


def top_cancelling_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five customers with most cancelled orders (the default job)."""
    return retail.top_customers(_customers(spark, tables_dir), _orders(spark, tables_dir))


TOP_CANCELLING_CUSTOMERS_SQL = """
WITH counted AS (
  SELECT c.customer_id, c.customer_fname, c.customer_lname, count(*) AS cancelled
  FROM shop_orders o JOIN shop_customers c ON o.order_customer_id = c.customer_id
  WHERE o.order_status = 'CANCELED'
  GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY cancelled DESC, customer_id) AS INTEGER) AS rank,
       customer_id, customer_fname, customer_lname, CAST(cancelled AS BIGINT) AS cancelled
FROM counted
ORDER BY rank
LIMIT 5
"""


def cancelled_orders_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled order count of every customer who has one."""
    return retail.cancelled_orders_per_customer(
        _customers(spark, tables_dir), _orders(spark, tables_dir)
    )


CANCELLED_ORDERS_PER_CUSTOMER_SQL = """
SELECT c.customer_id, c.customer_fname, c.customer_lname, CAST(count(*) AS BIGINT) AS cancelled
FROM shop_orders o JOIN shop_customers c ON o.order_customer_id = c.customer_id
WHERE o.order_status = 'CANCELED'
GROUP BY ALL
"""


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cities with most customers."""
    return retail.top_cities(_customers(spark, tables_dir), 10)


TOP_CITIES_SQL = """
WITH counted AS (
  SELECT customer_city, count(*) AS count FROM shop_customers GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, customer_city ASC NULLS LAST) AS INTEGER) AS rank,
       customer_city, CAST(count AS BIGINT) AS count
FROM counted ORDER BY rank LIMIT 10
"""


def customers_per_city_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer counts per city, written as a JSON-lines folder and read back."""
    counts = retail.customers_per_city(_customers(spark, tables_dir))
    target = work_path(spark, "customers_per_city")
    formats.write_json(counts, target)
    schema = T.StructType(
        [T.StructField("customer_city", T.StringType()), T.StructField("count", T.LongType())]
    )
    return formats.read_json(spark, target, schema)


CUSTOMERS_PER_CITY_EXPORT_SQL = """
SELECT customer_city, CAST(count(*) AS BIGINT) AS count FROM shop_customers GROUP BY 1
"""


def count_customers_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers are named exactly Ada Reed."""
    return retail.count_named(_customers(spark, tables_dir), FIRST_NAME, LAST_NAME)


COUNT_CUSTOMERS_NAMED_SQL = """
SELECT CAST(count(*) AS BIGINT) AS customers FROM shop_customers
WHERE customer_fname = 'Ada' AND customer_lname = 'Reed'
"""


def count_cities_with_plaza_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cities with a customer on a street ending in Plaza."""
    return retail.count_cities_with_suffix(_customers(spark, tables_dir), STREET_SUFFIX)


COUNT_CITIES_WITH_PLAZA_STREET_SQL = """
SELECT CAST(count(*) AS BIGINT) AS cities FROM (
  SELECT DISTINCT customer_city FROM shop_customers WHERE suffix(customer_street, 'Plaza'))
"""


def modal_city_for_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City where customers named Ada Reed are most frequent."""
    return retail.modal_city(_customers(spark, tables_dir), FIRST_NAME, LAST_NAME)


MODAL_CITY_FOR_NAME_SQL = """
SELECT customer_city, CAST(count(*) AS BIGINT) AS count FROM shop_customers
WHERE customer_fname = 'Ada' AND customer_lname = 'Reed'
GROUP BY 1 ORDER BY count DESC, customer_city ASC NULLS LAST LIMIT 1
"""


def shop_customer_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer-geography summary row."""
    return retail.customer_summary(
        _customers(spark, tables_dir), _orders(spark, tables_dir),
        FIRST_NAME, LAST_NAME, STREET_SUFFIX,
    )


SHOP_CUSTOMER_ANALYSIS_SQL = """
WITH named AS (
  SELECT customer_city, count(*) AS n FROM shop_customers
  WHERE customer_fname = 'Ada' AND customer_lname = 'Reed' GROUP BY 1),
cancel AS (
  SELECT c.customer_id, count(*) AS n
  FROM shop_orders o JOIN shop_customers c ON o.order_customer_id = c.customer_id
  WHERE o.order_status = 'CANCELED' GROUP BY 1)
SELECT
  CAST((SELECT count(*) FROM shop_customers) AS BIGINT) AS customers,
  CAST((SELECT count(*) FROM (SELECT DISTINCT customer_city FROM shop_customers)) AS BIGINT) AS cities,
  CAST((SELECT count(*) FROM shop_customers
        WHERE customer_fname = 'Ada' AND customer_lname = 'Reed') AS BIGINT) AS named,
  CAST((SELECT count(*) FROM (SELECT DISTINCT customer_city FROM shop_customers
        WHERE suffix(customer_street, 'Plaza'))) AS BIGINT) AS plaza_cities,
  (SELECT customer_city FROM named ORDER BY n DESC, customer_city ASC NULLS LAST LIMIT 1) AS named_city,
  (SELECT customer_id FROM cancel ORDER BY n DESC, customer_id LIMIT 1) AS top_canceller
"""


# --------------------------------------------------------------------------- order items


def order_item_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, mean line total, quantity and line count per order."""
    return order_items.order_measures(_items(spark, tables_dir))


ORDER_ITEM_REPORT_SQL = """
SELECT order_id,
       CAST(sum(CAST(total_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(CAST(total_price AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(total_price), 0)
         AS avg_line_revenue,
       CAST(sum(quantity) AS BIGINT) AS items,
       CAST(count(*) AS BIGINT) AS lines
FROM order_lines GROUP BY order_id
"""


def revenue_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue of each order."""
    return order_items.revenue_per_order(_items(spark, tables_dir))


REVENUE_PER_ORDER_SQL = """
SELECT order_id, CAST(sum(CAST(total_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM order_lines GROUP BY order_id
"""


def avg_line_revenue_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean line total within each order."""
    return order_items.avg_line_revenue_per_order(_items(spark, tables_dir))


AVG_LINE_REVENUE_PER_ORDER_SQL = """
SELECT order_id,
       CAST(sum(CAST(total_price AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(count(total_price), 0)
         AS avg_line_revenue
FROM order_lines GROUP BY order_id
"""


def items_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of line quantities of each order."""
    return order_items.items_per_order(_items(spark, tables_dir))


ITEMS_PER_ORDER_SQL = """
SELECT order_id, CAST(sum(quantity) AS BIGINT) AS items FROM order_lines GROUP BY order_id
"""


def avg_quantity_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quantity per order line of each product."""
    return order_items.avg_quantity_per_product(_items(spark, tables_dir))


AVG_QUANTITY_PER_PRODUCT_SQL = """
SELECT product_id, avg(CAST(quantity AS DOUBLE)) AS avg_quantity FROM order_lines GROUP BY product_id
"""


def revenue_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched orders and item revenue of every customer."""
    return order_items.revenue_per_customer(
        _customers(spark, tables_dir), _orders(spark, tables_dir), _items(spark, tables_dir)
    )


REVENUE_PER_CUSTOMER_SQL = """
SELECT c.customer_id,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(sum(CAST(i.total_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM order_lines i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN shop_customers c ON o.order_customer_id = c.customer_id
GROUP BY c.customer_id
"""


def revenue_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue, line count and quantity of every product."""
    return order_items.product_measures(_items(spark, tables_dir))


REVENUE_PER_PRODUCT_SQL = """
SELECT product_id,
       CAST(sum(CAST(total_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM order_lines GROUP BY product_id
"""


def cancellation_rate_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each city's orders that are cancelled."""
    return retail.cancellation_rate_per_city(_customers(spark, tables_dir), _orders(spark, tables_dir))


CANCELLATION_RATE_PER_CITY_SQL = """
SELECT c.customer_city,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count_if(o.order_status = 'CANCELED') AS BIGINT) AS cancelled,
       count_if(o.order_status = 'CANCELED') / count(*) AS rate
FROM shop_orders o JOIN shop_customers c ON o.order_customer_id = c.customer_id
GROUP BY c.customer_city
"""


def revenue_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per order day and status, the time view of the shop export."""
    return order_items.revenue_per_day(_items(spark, tables_dir), _orders(spark, tables_dir))


REVENUE_PER_DAY_SQL = """
SELECT CAST(order_date AS DATE) AS day, order_status,
       CAST(sum(CAST(total_price AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS revenue
FROM order_lines JOIN shop_orders USING (order_id)
GROUP BY ALL
"""


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products are ordered together, and in how many orders."""
    return order_items.products_bought_together(_items(spark, tables_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS orders
FROM order_lines a JOIN order_lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
"""


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether customers come back in the months after their first order."""
    return retail.customer_retention(_customers(spark, tables_dir), _orders(spark, tables_dir))


CUSTOMER_RETENTION_SQL = """
WITH visits AS (
  SELECT DISTINCT order_customer_id AS customer, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM shop_orders WHERE order_customer_id IN (SELECT customer_id FROM shop_customers)),
cohorts AS (SELECT customer, min(month) AS cohort FROM visits GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       count(*) AS customers, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS share
FROM visits JOIN cohorts USING (customer) JOIN sizes USING (cohort)
GROUP BY 1, 2
"""


def shop_export_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders and order items break each rule; the sound ones are written for later jobs."""
    run = export_check.clean_export(
        spark, _customers(spark, tables_dir), _orders(spark, tables_dir), _items(spark, tables_dir),
        work_path(spark, "shop_export"),
    )
    return spark.read.parquet(f"{run}/report")


SHOP_EXPORT_CLEANUP_SQL = """
WITH orders AS (
  SELECT order_customer_id IS NULL OR order_customer_id NOT IN (SELECT customer_id FROM shop_customers) AS no_customer,
         order_status IS NULL OR NOT regexp_full_match(order_status, '[A-Z_]+') AS bad_status
  FROM shop_orders),
items AS (
  SELECT row_number() OVER (PARTITION BY order_item_id) > 1 AS repeated,
         order_id NOT IN (SELECT order_id FROM shop_orders) AS no_order,
         quantity IS NULL OR quantity < 1 AS bad_quantity,
         total_price IS NULL OR coalesce(
           CAST(total_price AS DECIMAL(18, 2)) <> quantity * CAST(unit_price AS DECIMAL(18, 2)), false) AS bad_total
  FROM order_lines)
SELECT 'shop_orders' AS source, 'no_customer' AS rule, count_if(no_customer) AS rows FROM orders
UNION ALL SELECT 'shop_orders', 'bad_status', count_if(bad_status) FROM orders
UNION ALL SELECT 'shop_orders', 'clean', count_if(NOT (no_customer OR bad_status)) FROM orders
UNION ALL SELECT 'order_lines', 'repeated', count_if(repeated) FROM items
UNION ALL SELECT 'order_lines', 'no_order', count_if(no_order) FROM items
UNION ALL SELECT 'order_lines', 'bad_quantity', count_if(bad_quantity) FROM items
UNION ALL SELECT 'order_lines', 'bad_total', count_if(bad_total) FROM items
UNION ALL SELECT 'order_lines', 'clean', count_if(NOT (repeated OR no_order OR bad_quantity OR bad_total)) FROM items
"""


def run_order_item_report(
    spark: SparkSession, lines_path: str, out_dir: str, on_error: str = records.FAIL
) -> DataFrame:
    """The order-item job over comma-separated item lines.

    Parses fields 1 to 4 by position (failing on a malformed line unless
    ``on_error="keep"``, which writes such lines unchanged to
    ``out_dir/malformed``), writes each measure as ``order_id,value`` text lines
    below ``out_dir``, and returns the measures.
    The total line count is written to ``out_dir/line_count``.
    """
    lines = formats.read_lines(spark, lines_path)
    parsed = records.parse_order_items(lines, on_error=on_error)
    if on_error == records.KEEP:
        formats.write_lines(parsed.filter("NOT valid"), f"{out_dir}/malformed", ["line"])
        parsed = parsed.filter("valid")
    measures = cut_lineage(order_items.order_measures(parsed))
    for column in ["revenue", "avg_line_revenue", "items"]:
        formats.write_lines(measures, f"{out_dir}/{column}", ["order_id", column])
    lines.agg(F.count(F.lit(1)).alias("lines")).write.json(f"{out_dir}/line_count")
    return measures


# --------------------------------------------------------------------------- command line


def run_customer_analysis(
    spark: SparkSession, customers_path: str, orders_path: str, out_dir: str,
    first: str = FIRST_NAME, last: str = LAST_NAME, suffix: str = STREET_SUFFIX,
) -> dict[str, DataFrame]:
    """The customer job from JSON-lines exports with declared schemas.

    Writes the per-city counts as JSON lines below ``out_dir`` and returns the
    reports by name.
    """
    customers = formats.read_json(spark, customers_path, formats.SHOP_CUSTOMER_SCHEMA)
    orders = formats.read_json(spark, orders_path, formats.SHOP_ORDER_SCHEMA)
    formats.write_json(retail.customers_per_city(customers), f"{out_dir}/customers_per_city")
    return {
        "summary": retail.customer_summary(customers, orders, first, last, suffix),
        "top_cities": retail.top_cities(customers, 10),
        "top_cancelling_customers": retail.top_customers(customers, orders, "CANCELED", 5),
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Customer geography report")
    parser.add_argument("customers")
    parser.add_argument("orders")
    parser.add_argument("out_dir")
    parser.add_argument("--first", default=FIRST_NAME)
    parser.add_argument("--last", default=LAST_NAME)
    parser.add_argument("--suffix", default=STREET_SUFFIX)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("customer-analysis").getOrCreate()
    reports = run_customer_analysis(
        spark, args.customers, args.orders, args.out_dir, args.first, args.last, args.suffix
    )
    for name, df in reports.items():
        print(name)
        df.show(truncate=False)


if __name__ == "__main__":
    main()
