"""Bloom filters kept as distributed bit tables.

A filter of ``m`` bits and ``k`` hash positions is the table ``(slot long,
bits long)``: bit ``p`` lives in word ``slot = p div 64`` at ``p mod 64``.
Only slots with a set bit are stored.  Building explodes the ``k`` positions
of every word and ORs them per slot (``bit_or``, with a map-side partial
step); probing joins the positions of each probe with the slots.  Nothing is
collected: the table is as distributed as the data, and filters with the same
``m`` and ``k`` merge by a bitwise OR per slot.

Positions use double hashing on two 64-bit xxHash values of the word:
``p_i = (h1 mod m + i * (h2 mod m)) mod m`` for ``i = 0 .. k-1``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Seed that tells the second hash apart from the first.
SECOND_HASH_SEED = 0x5BD1E995


@dataclass(frozen=True)
class BloomFilter:
    """A bit table with its size ``m`` (bits) and ``k`` (hash positions)."""

    bits: DataFrame
    m: int
    k: int


def optimal_size(n: int, fpp: float) -> tuple[int, int]:
    """``(m, k)`` for ``n`` distinct items at false-positive rate ``fpp``."""
    if not 0.0 < fpp < 1.0:
        raise ValueError("fpp must lie strictly between 0 and 1")
    if n <= 0:
        return 64, 1
    m = math.ceil(-n * math.log(fpp) / (math.log(2) ** 2))
    k = max(1, round(m / n * math.log(2)))
    return m, k


def positions(word: Column, m: int, k: int) -> Column:
    """The ``k`` bit positions of ``word`` in a filter of ``m`` bits."""
    h1 = F.pmod(F.xxhash64(word), F.lit(m))
    h2 = F.pmod(F.xxhash64(F.lit(SECOND_HASH_SEED), word), F.lit(m))
    # Plain expressions per position (k is known), so the whole step compiles.
    return F.array(*[F.pmod(h1 + F.lit(i).cast("long") * h2, F.lit(m)) for i in range(k)])


def _slot_masks(words: DataFrame, col: str, m: int, k: int, keep: list[str]) -> DataFrame:
    pos = F.explode(positions(F.col(col), m, k)).alias("_pos")
    return words.select(*keep, pos).select(
        *keep,
        F.shiftright("_pos", 6).alias("slot"),
        F.expr("shiftleft(1L, CAST(_pos % 64 AS INT))").alias("mask"),
    )


def build(words: DataFrame, m: int, k: int, col: str = "word") -> BloomFilter:
    """Insert every value of ``col`` into an ``(m, k)`` filter."""
    bits = (
        _slot_masks(words.filter(F.col(col).isNotNull()), col, m, k, [])
        .groupBy("slot")
        .agg(F.bit_or("mask").alias("bits"))
    )
    return BloomFilter(bits, m, k)


def build_per_group(words: DataFrame, group: str, m: int, k: int, col: str = "word") -> DataFrame:
    """One ``(m, k)`` filter per value of ``group``: rows ``(group, slot, bits)``."""
    return (
        _slot_masks(words.filter(F.col(col).isNotNull()), col, m, k, [group])
        .groupBy(group, "slot")
        .agg(F.bit_or("mask").alias("bits"))
    )


def empty(spark: SparkSession, m: int, k: int) -> BloomFilter:
    """An unpopulated filter; the identity of :func:`merge`."""
    return BloomFilter(spark.createDataFrame([], "slot long, bits long"), m, k)


def merge(*filters: BloomFilter) -> BloomFilter:
    """Bitwise OR of filters with equal ``m`` and ``k``."""
    if not filters:
        raise ValueError("merge needs at least one filter")
    m, k = filters[0].m, filters[0].k
    if any(f.m != m or f.k != k for f in filters):
        raise ValueError("only filters with equal m and k can be merged")
    stacked = filters[0].bits
    for f in filters[1:]:
        stacked = stacked.unionByName(f.bits)
    return BloomFilter(stacked.groupBy("slot").agg(F.bit_or("bits").alias("bits")), m, k)


def merge_groups(per_group: DataFrame, m: int, k: int) -> BloomFilter:
    """Merge the per-group filters of :func:`build_per_group` into one."""
    return BloomFilter(per_group.groupBy("slot").agg(F.bit_or("bits").alias("bits")), m, k)


def fill(bloom: BloomFilter) -> DataFrame:
    """One row: the fraction of the ``m`` bits that are set."""
    return bloom.bits.agg(
        (F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)) / F.lit(float(bloom.m))).alias("fill")
    )


def probe(bloom: BloomFilter, probes: DataFrame, col: str = "word") -> DataFrame:
    """Each distinct probe with ``might_contain``: all its ``k`` bits are set.

    The probe positions join the slot table on ``slot``; Catalyst broadcasts the
    table when its size statistics are small and shuffles both sides otherwise.
    """
    distinct = probes.select(col).filter(F.col(col).isNotNull()).distinct()
    masks = _slot_masks(distinct, col, bloom.m, bloom.k, [col])
    hit = F.coalesce(F.col("bits").bitwiseAND(F.col("mask")) != 0, F.lit(False))
    return (
        masks.join(bloom.bits, "slot", "left")
        .groupBy(col)
        .agg(F.bool_and(hit).alias("might_contain"))
    )


def error_report(flags: DataFrame) -> DataFrame:
    """Errors of ``(word, in_corpus, might_contain)`` rows against exact membership."""
    return flags.agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if(~F.col("in_corpus")).alias("absent"),
        F.count_if(~F.col("in_corpus") & F.col("might_contain")).alias("false_positives"),
        F.count_if(F.col("in_corpus") & ~F.col("might_contain")).alias("false_negatives"),
    ).select(
        "probes", "absent", "false_positives", "false_negatives",
        F.try_divide((F.col("false_positives") + F.col("false_negatives")).cast("double"),
                     F.col("probes")).alias("error_rate"),
    )


def save(bloom_filter: BloomFilter, path: str) -> None:
    """Store the bit table and its ``(m, k)`` below ``path``."""
    bloom_filter.bits.write.parquet(f"{path}/bits")
    spark = bloom_filter.bits.sparkSession
    spark.range(1).select(
        F.lit(bloom_filter.m).cast("long").alias("m"), F.lit(bloom_filter.k).cast("int").alias("k")
    ).write.parquet(f"{path}/size")


def load(spark: SparkSession, path: str) -> BloomFilter:
    """A filter stored by :func:`save`."""
    size = spark.read.parquet(f"{path}/size").first()
    return BloomFilter(spark.read.parquet(f"{path}/bits"), int(size["m"]), int(size["k"]))
