"""Distributed global numbering of rows in a total order.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task.  Here rows are range-partitioned on the order keys and sorted
within each partition; a row's number is its index inside the partition plus
the row count of all earlier partitions.  Only the per-partition counts (one
row per partition) are combined in one place, and they are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import cut_lineage

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def global_row_number(
    df: DataFrame, order: Sequence[str], name: str = "row_number", partitions: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """``df`` with ``name`` = 1-based position of the row in ascending ``order``.

    ``order`` should be unique for a reproducible numbering; rows that tie on
    it are numbered in an unspecified order.  With ``total``, a column of that
    name carries the row count of ``df``, taken from the same per-partition
    counts (no extra pass).
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_last() for c in order]
    ordered = df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    # Range boundaries are drawn anew for every run of the plan, so the counts
    # and the rows must both come from one written result.
    tagged = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftrightunsigned("_mid", _PARTITION_SHIFT).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit((1 << _PARTITION_SHIFT) - 1)) + 1).alias("_local"),
    ))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
        F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    extra = [F.col("_total").alias(total)] if total else []
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).alias(name),
        *extra,
    )


def repeat_rows(df: DataFrame, copies: str, chunk: int = 10_000) -> DataFrame:
    """Each row ``copies`` times, without that column; none for 0 or less.

    Copies are made in chunks, so no array is longer than ``chunk`` or the
    number of chunks.
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies) - 1, F.lit(chunk).cast("long")))
    chunks = df.where(F.col(copies) > 0).withColumn("_start", start)
    size = F.least(F.lit(chunk), F.col(copies) - F.col("_start")).cast("int")
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), size))).drop(copies, "_start", "_copy")
