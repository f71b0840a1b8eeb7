"""The checked shop export: reasons, sound rows and a second run."""

from __future__ import annotations

import os
import tempfile

from strata.operators import export_check as ec

ITEMS = "order_item_id long, order_id long, product_id long, quantity int, total_price double, unit_price double"
ORDERS = "order_id long, order_customer_id long, order_status string"


def test_rows_are_kept_or_set_aside_once(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    orders = spark.createDataFrame(
        [(10, 1, "COMPLETE"), (11, None, "ON_HOLD"), (12, 9, "closed"), (13, 2, ""), (14, 2, None), (15, 2, "CLOSED\n")], ORDERS
    )
    items = spark.createDataFrame(
        [(1, 10, 5, 3, 0.3, 0.1), (1, 10, 5, 3, 0.3, 0.1), (1, 10, 5, 3, 0.3, 0.1),
         (2, 99, 5, 0, 1.0, 1.0), (2, 99, 5, 0, 1.0, 1.0), (3, 10, 5, None, 7.0, 1.0), (4, 11, 5, 2, None, 1.0)],
        ITEMS,
    )
    out = os.path.join(tempfile.mkdtemp(prefix="strata-export-"), "out")
    run = ec.clean_export(spark, customers, orders, items, out)
    assert [r.order_id for r in ec.sound_rows(spark, run, "orders").collect()] == [10]
    why = {r.order_id: r.reasons for r in ec.set_aside(spark, run, "orders").collect()}
    assert why == {11: ["no_customer"], 12: ["no_customer", "bad_status"], **{i: ["bad_status"] for i in (13, 14, 15)}}
    assert [r.order_item_id for r in ec.sound_rows(spark, run, "order_items").collect()] == [1]
    aside = sorted((r.order_item_id, r.reasons) for r in ec.set_aside(spark, run, "order_items").collect())
    faults = ["no_order", "bad_quantity", "bad_total"]
    assert aside == [(1, ["repeated"]), (1, ["repeated"]), (2, faults), (2, ["repeated", *faults]),
                     (3, ["bad_quantity"]), (4, ["bad_total"])]

    shuffled = items.orderBy("total_price", ascending=False).repartition(3)
    assert ec.clean_export(spark, customers, orders, shuffled, out) == run
    assert ec.clean_export(spark, customers, orders, items.limit(6), out) != run


def test_an_empty_export_reports_zeros(spark):
    customers = spark.createDataFrame([], "customer_id long")
    out = os.path.join(tempfile.mkdtemp(prefix="strata-export-"), "out")
    run = ec.clean_export(spark, customers, spark.createDataFrame([], ORDERS), spark.createDataFrame([], ITEMS), out)
    assert [r.rows for r in spark.read.parquet(f"{run}/report").collect()] == [0] * 8
