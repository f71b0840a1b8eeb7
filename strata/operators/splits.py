"""Train/test splits: seeded random, contiguous folds and per-key holdouts.

* ``hash_split`` assigns each row by a seeded 64-bit hash of its values, so
  the split is reproducible whatever the partitioning or a task retry.
* ``contiguous_folds`` numbers all rows in a total order with a distributed
  global rank and cuts ``k`` consecutive blocks.
* ``holdout_per_key`` marks positions ``start..stop`` of each key's ordered
  rows as test.  Only the first ``stop`` distinct rows of a key matter, so the
  per-key ranking is a top-k (Spark applies the window group limit before the
  shuffle) and a key holding a large share of the rows never travels whole.
  Identical rows are counted once with their multiplicity and expanded again
  at the end, so repeated rows keep consecutive positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ranking import global_row_number, repeat_rows

_SCALE = 1_000_000


def hash_split(
    df: DataFrame,
    weights: Sequence[float],
    seed: int,
    labels: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with ``split`` = one of ``labels``, drawn with the given weights.

    The draw is ``xxhash64(seed, row values) mod 10^6`` against the cumulative
    weights; equal rows fall together.
    """
    if len(weights) != len(labels):
        raise ValueError("one label per weight")
    total = float(sum(weights))
    cols = list(columns) if columns else df.columns
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(_SCALE))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(int(round(acc * _SCALE)))
    label = F.lit(labels[-1])
    for bound, name in reversed(list(zip(bounds, labels[:-1]))):
        label = F.when(u < F.lit(bound), F.lit(name)).otherwise(label)
    return df.withColumn("split", label)


def contiguous_folds(df: DataFrame, order: Sequence[str], k: int = 5) -> DataFrame:
    """``df`` with ``fold`` 1..k: consecutive blocks of ``N div k`` rows in
    ``order``, the remainder joining fold ``k`` (all rows in fold ``k`` when
    there are fewer than ``k``)."""
    numbered = global_row_number(df, order, "_r", total="_n")
    size = F.floor(F.col("_n") / F.lit(k))
    fold = F.when(size == 0, F.lit(k)).otherwise(
        F.least(F.lit(k), (F.floor((F.col("_r") - 1) / size) + 1).cast("int"))
    )
    return numbered.withColumn("fold", fold.cast("int")).drop("_r", "_n")


def _first_positions(distinct: DataFrame, key: str, order: Sequence[str], limit: int) -> DataFrame:
    """Per key, its first ``limit`` distinct rows with the position range
    ``[_first, _last]`` their copies occupy."""
    rank = Window.partitionBy(key).orderBy(*order)
    top = distinct.withColumn("_rn", F.row_number().over(rank)).filter(F.col("_rn") <= limit)
    running = Window.partitionBy(key).orderBy("_rn").rowsBetween(Window.unboundedPreceding, 0)
    return top.withColumn("_last", F.sum("_copies").over(running)).withColumn(
        "_first", F.col("_last") - F.col("_copies") + 1
    )


def _overlap(start: int, stop: int):
    lo = F.greatest(F.col("_first"), F.lit(start))
    hi = F.least(F.col("_last"), F.lit(stop))
    return F.greatest(hi - lo + 1, F.lit(0))


def _expand(df: DataFrame, columns: Sequence[str], test: str, extra: Sequence = ()) -> DataFrame:
    """One row per copy: ``test`` copies labelled test, the rest train."""
    counts = F.array(
        F.struct(F.lit("test").alias("role"), F.col(test).cast("long").alias("n")),
        F.struct(F.lit("train").alias("role"), (F.col("_copies") - F.col(test)).cast("long").alias("n")),
    )
    roles = df.select(*extra, *columns, F.explode(counts).alias("_r"))
    named = [c for c in roles.columns if c != "_r"]
    return repeat_rows(roles.select(*named, F.col("_r.role").alias("role"), F.col("_r.n").alias("_n")), "_n")


def holdout_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    ranges: dict[str, tuple[int, int]],
    max_test: int | None = None,
) -> DataFrame:
    """Each row once per named range with ``role`` test or train.

    A row is test in range ``(start, stop)`` when its 1-based position among
    its key's rows in ``order`` lies in ``start..stop``.  With ``max_test``,
    test rows are taken in global ``(key, order)`` order until that many are
    taken; later candidates become train.  Output: ``set`` (the range name),
    the input columns and ``role``.
    """
    columns = list(df.columns)
    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    deepest = max(stop for _start, stop in ranges.values())
    heads = _first_positions(distinct, key, order, deepest)
    parts = []
    for name, (start, stop) in ranges.items():
        tests = heads.select(*columns, _overlap(start, stop).alias("_test")).filter("_test > 0")
        if max_test is not None:
            tests = _cap_tests(tests, columns, [key, *order], max_test)
        labelled = distinct.join(tests, columns, "left").withColumn(
            "_test", F.coalesce(F.col("_test"), F.lit(0))
        )
        parts.append(_expand(labelled, columns, "_test", [F.lit(name).alias("set")]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _cap_tests(tests: DataFrame, columns: Sequence[str], order: Sequence[str], cap: int) -> DataFrame:
    """Keep the first ``cap`` test copies in ``order``: a distributed top-k."""
    ones = F.array_repeat(F.lit(1), F.col("_test").cast("int"))
    copies = tests.select(*columns, F.explode(ones).alias("_one"))
    first = copies.orderBy(*order).limit(cap)
    return first.groupBy(*columns).agg(F.count(F.lit(1)).alias("_test"))
