"""Shop jobs against DuckDB statements of the same results, plus edge cases."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from strata.operators import order_items, retail
from strata.plans import shop

CASES = [
    (shop.top_cancelling_customers, shop.TOP_CANCELLING_CUSTOMERS_SQL),
    (shop.cancelled_orders_per_customer, shop.CANCELLED_ORDERS_PER_CUSTOMER_SQL),
    (shop.top_cities, shop.TOP_CITIES_SQL),
    (shop.customers_per_city_export, shop.CUSTOMERS_PER_CITY_EXPORT_SQL),
    (shop.count_customers_named, shop.COUNT_CUSTOMERS_NAMED_SQL),
    (shop.count_cities_with_plaza_street, shop.COUNT_CITIES_WITH_PLAZA_STREET_SQL),
    (shop.modal_city_for_name, shop.MODAL_CITY_FOR_NAME_SQL),
    (shop.shop_customer_analysis, shop.SHOP_CUSTOMER_ANALYSIS_SQL),
    (shop.order_item_report, shop.ORDER_ITEM_REPORT_SQL),
    (shop.revenue_per_order, shop.REVENUE_PER_ORDER_SQL),
    (shop.avg_line_revenue_per_order, shop.AVG_LINE_REVENUE_PER_ORDER_SQL),
    (shop.items_per_order, shop.ITEMS_PER_ORDER_SQL),
    (shop.avg_quantity_per_product, shop.AVG_QUANTITY_PER_PRODUCT_SQL),
    (shop.revenue_per_customer, shop.REVENUE_PER_CUSTOMER_SQL),
    (shop.revenue_per_product, shop.REVENUE_PER_PRODUCT_SQL),
    (shop.cancellation_rate_per_city, shop.CANCELLATION_RATE_PER_CITY_SQL),
    (shop.customer_retention, shop.CUSTOMER_RETENTION_SQL),
    (shop.shop_export_cleanup, shop.SHOP_EXPORT_CLEANUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_flagship_columns(spark, sf001):
    df = shop.top_cancelling_customers(spark, sf001)
    assert df.columns == ["rank", "customer_id", "customer_fname", "customer_lname", "cancelled"]
    ranks = [r["rank"] for r in df.collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_distinct_cities_count_null_once(spark):
    rows = [
        (1, "A", "B", "1 Elm Plaza", "X"),
        (2, "A", "B", "2 Elm Plaza", "X"),
        (3, "A", "B", "3 Elm Plaza", None),
        (4, "A", "B", "4 Elm plaza", "Y"),
        (5, "A", "B", "5 Elm Plaza ", "Z"),
        (6, "A", "B", None, "W"),
    ]
    customers = spark.createDataFrame(
        rows, "customer_id long, customer_fname string, customer_lname string,"
        " customer_street string, customer_city string"
    )
    assert retail.count_cities_with_suffix(customers, "Plaza").first()["cities"] == 2


def test_revenue_is_exact(spark):
    items = spark.createDataFrame(
        [(1, 10, 7, 1, 0.10, 0.10), (2, 10, 7, 4, 0.20, 0.05), (3, 11, 7, None, None, 1.0)],
        "order_item_id long, order_id long, product_id long, quantity int,"
        " total_price double, unit_price double",
    )
    got = {r["order_id"]: r for r in order_items.order_measures(items).collect()}
    assert str(got[10]["revenue"]) == "0.30"
    assert got[10]["avg_line_revenue"] == pytest.approx(0.15)
    assert got[10]["items"] == 5 and got[10]["lines"] == 2
    assert got[11]["revenue"] is None and got[11]["items"] is None and got[11]["lines"] == 1


def test_modal_city_ties_and_null(spark):
    customers = spark.createDataFrame(
        [(1, "Ada", "Reed", None), (2, "Ada", "Reed", "b"), (3, "Ada", "Reed", "a"),
         (4, "Ada", "Reed", None)],
        "customer_id long, customer_fname string, customer_lname string, customer_city string",
    )
    row = retail.modal_city(customers, "Ada", "Reed").first()
    assert row["customer_city"] is None and row["count"] == 2
    none = retail.modal_city(customers.filter(F.lit(False)), "Ada", "Reed")
    assert none.count() == 0
