"""Check a shop export before anyone reports on it.

Sound orders and order items are written for later jobs; the other rows are set
aside, each with all its reasons. Rules for orders: ``no_customer`` (the customer
is unknown) and ``bad_status`` (not made of A to Z and ``_``). Rules for order
items: ``repeated`` (a further row of an item that was read already),
``no_order`` (the order is unknown), ``bad_quantity`` (below 1 or missing) and
``bad_total`` (missing, or not the quantity times the unit price, in cents).

Copies of an item are counted before anything is joined, so an item that fills a
third of the export moves as one row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.ranking import repeat_rows
from strata.streaming.io import hadoop_path

STATUS = r"\A[A-Z_]+\z"
CENTS = "decimal(18,2)"
ORDER_RULES = ["no_customer", "bad_status"]
ITEM_RULES = ["repeated", "no_order", "bad_quantity", "bad_total"]
REASONS = "reasons"


def _reasons(rules: dict[str, Column]) -> Column:
    """The names of the rules that a row breaks; a rule that gives null is not broken."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))


def _with_known(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """``rows`` with ``_known``: whether ``key`` is in the one-column table ``known``; a null is not."""
    ids = known.toDF("_id").dropna().distinct().withColumn("_known", F.lit(True))
    joined = rows.join(ids, F.col(key) == F.col("_id"), "left").drop("_id")
    return joined.withColumn("_known", F.coalesce("_known", F.lit(False)))


def check_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with the ``reasons`` against it, none for a sound one."""
    checked = _with_known(orders, "order_customer_id", customers.select("customer_id"))
    status = F.coalesce(F.col("order_status").rlike(STATUS), F.lit(False))
    rules = {"no_customer": ~F.col("_known"), "bad_status": ~status}
    return checked.withColumn(REASONS, _reasons(rules)).select(*orders.columns, REASONS)


def check_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order item with the ``reasons`` against it; one row of an item's copies is not ``repeated``."""
    copies = items.groupBy(*items.columns).agg(F.count("*").alias("_copies"))
    versions = Window.partitionBy("order_item_id").orderBy(*[c for c in items.columns if c != "order_item_id"])
    numbered = copies.withColumn("_first", F.row_number().over(versions) == 1)
    total, unit = F.col("total_price").cast(CENTS), F.col("unit_price").cast(CENTS)
    rules = {
        "no_order": ~F.col("_known"),
        "bad_quantity": F.col("quantity").isNull() | (F.col("quantity") < 1),
        "bad_total": total.isNull() | (total != F.col("quantity") * unit),
    }
    checked = _with_known(numbered, "order_id", orders.select("order_id")).withColumn(REASONS, _reasons(rules))
    first = checked.where("_first").select(*items.columns, REASONS)
    further = checked.withColumn("_copies", F.col("_copies") - F.col("_first").cast("long"))
    further = further.withColumn(REASONS, F.concat(F.array(F.lit("repeated")), REASONS))
    return first.unionByName(repeat_rows(further.select(*items.columns, REASONS, "_copies"), "_copies"))


def fingerprint(*tables: DataFrame) -> str:
    """A name for the content of the tables that does not depend on the order of their rows."""
    parts = []
    for rows in tables:
        row = [F.col(c) for c in sorted(rows.columns)]
        sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")) for seed in (1, 2)]
        parts.append(rows.agg(F.count("*").alias("n"), *[F.coalesce(s, F.lit(0)).alias(f"s{i}") for i, s in enumerate(sums)]).first())
    return uuid.uuid5(uuid.NAMESPACE_OID, repr([[str(v) for v in part] for part in parts])).hex


def _finished_run(spark: SparkSession, folder: str) -> str | None:
    fs, reports = hadoop_path(spark, f"{folder}/run=*/report/_SUCCESS")
    runs = sorted(s.getPath().getParent().getParent().getName() for s in fs.globStatus(reports) or [])
    return f"{folder}/{runs[0]}" if runs else None


def clean_export(spark: SparkSession, customers: DataFrame, orders: DataFrame, items: DataFrame, out_dir: str) -> str:
    """Write the checked export below ``out_dir`` and return its folder.

    ``sound_rows`` and ``set_aside`` read the orders and order items from it;
    its ``report`` has ``source, rule, rows``. The same export always leads to the same folder: a
    second run finds it finished and writes nothing. A run that was stopped
    never counts, since the report is written last.
    """
    folder = f"{out_dir}/export={fingerprint(customers, orders, items)}"
    finished = _finished_run(spark, folder)
    if finished:
        return finished
    run = f"{folder}/run={uuid.uuid4().hex}"
    sources = {
        "shop_orders": ("orders", ORDER_RULES, check_orders(orders, customers)),
        "order_lines": ("order_items", ITEM_RULES, check_items(items, orders)),
    }
    counts, rules = [], []
    for source, (name, names, checked) in sources.items():
        # One pass writes both parts; readers tell them apart by the flag.
        checked.withColumn("sound", F.size(REASONS) == 0).write.parquet(f"{run}/checked_{name}")
        written = spark.read.parquet(f"{run}/checked_{name}")
        rule = F.explode(F.when(F.col("sound"), F.array(F.lit("clean"))).otherwise(F.col(REASONS)))
        counts.append(written.select(F.lit(source).alias("source"), rule.alias("rule")))
        rules += [(source, rule) for rule in [*names, "clean"]]
    found = counts[0].union(counts[1]).groupBy("source", "rule").agg(F.count("*").alias("rows"))
    every = spark.createDataFrame(rules, "source string, rule string")
    report = every.join(found, ["source", "rule"], "left").select("source", "rule", F.coalesce("rows", F.lit(0)).alias("rows"))
    report.coalesce(1).write.parquet(f"{run}/report")
    return run


def sound_rows(spark: SparkSession, run: str, name: str) -> DataFrame:
    """The sound ``orders`` or ``order_items`` of a checked export."""
    return spark.read.parquet(f"{run}/checked_{name}").where("sound").drop("sound", REASONS)


def set_aside(spark: SparkSession, run: str, name: str) -> DataFrame:
    """The other ``orders`` or ``order_items``, with the ``reasons`` against each."""
    return spark.read.parquet(f"{run}/checked_{name}").where("NOT sound").drop("sound")
