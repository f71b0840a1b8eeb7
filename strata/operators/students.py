"""Student record lookups and a keyed store with a unique student id.

Typed rows carry ``id, first_name, last_name, birth_date, course_ids, gpa``.
Lookups return distinct name tuples of rows with a non-null id.  The store is
a Parquet folder; a unique key is enforced on insert, so loading the same
input twice adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ranking import global_row_number, repeat_rows
from strata.session import cut_lineage

STUDENT_COLUMNS = ["id", "first_name", "last_name", "birth_date", "course_ids", "gpa"]


def students_in_course(students: DataFrame, course: int) -> DataFrame:
    """Distinct ``(id, first_name, last_name)`` enrolled in ``course``."""
    return (
        students.filter(F.col("id").isNotNull() & F.array_contains("course_ids", course))
        .select("id", "first_name", "last_name")
        .distinct()
    )


def students_by_gpa(students: DataFrame, gpa: float, inclusive: bool = True) -> DataFrame:
    """Distinct ``(id, first_name, last_name, gpa)`` with GPA at or above
    (``inclusive``) or strictly above the threshold; null GPA never qualifies."""
    test = F.col("gpa") >= F.lit(gpa) if inclusive else F.col("gpa") > F.lit(gpa)
    return (
        students.filter(F.col("id").isNotNull() & test)
        .select("id", "first_name", "last_name", "gpa")
        .distinct()
    )


def course_enrollment_counts(students: DataFrame) -> DataFrame:
    """Distinct students per course; repeated ids and courses count once."""
    enrolled = students.filter(F.col("id").isNotNull()).select(
        F.explode(F.array_distinct("course_ids")).alias("course"), "id"
    )
    return (
        enrolled.filter(F.col("course").isNotNull())
        .groupBy("course")
        .agg(F.count_distinct("id").alias("students"))
    )


def numbered_roster(students: DataFrame, course: int) -> DataFrame:
    """Students of one course numbered from 1 by last name, first name, id.

    The numbering is a distributed global rank (range partitioning plus
    per-partition offsets), not a single-partition window.
    """
    roster = students_in_course(students, course)
    numbered = global_row_number(roster, ["last_name", "first_name", "id"], "position")
    return numbered.select(
        F.col("position").cast("int").alias("position"),
        "id",
        "first_name",
        "last_name",
        F.format_string("%d. %s %s", F.col("position"), F.col("first_name"),
                        F.col("last_name")).alias("label"),
    )


def insert_unique(
    spark: SparkSession, rows: DataFrame, store: str, key: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` to the Parquet ``store`` keeping ``key`` unique.

    Rows with a null key, keys already stored, and all but one row of each new
    key are rejected.  The kept row of a key is its smallest row in column
    order, chosen by an aggregate (not a window), so a key repeated very often
    is folded map-side.  Returns ``(stored_now, rejected)``; ``rejected``
    carries a ``reason``.  The caller is the single writer of the store.
    """
    columns = rows.columns
    row = F.struct(*columns)
    if _store_exists(spark, store):
        known = spark.read.parquet(store).select(key)
    else:
        known = rows.sparkSession.createDataFrame([], rows.select(key).schema)
    keyed = rows.filter(F.col(key).isNotNull())
    fresh = keyed.join(known, key, "left_anti")
    existing = keyed.join(known, key, "left_semi")

    copies = fresh.groupBy(key, row.alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    chosen = copies.groupBy(key).agg(F.min("row").alias("kept"))
    marked = copies.join(chosen, key).select(
        "row", "copies", (F.col("row") == F.col("kept")).alias("is_kept")
    )
    kept = marked.filter("is_kept").select("row.*")
    spare = marked.select("row", (F.col("copies") - F.col("is_kept").cast("long")).alias("_spare"))
    duplicates = repeat_rows(spare, "_spare").select("row.*")

    rejected = (
        rows.filter(F.col(key).isNull()).withColumn("reason", F.lit("null key"))
        .unionByName(existing.withColumn("reason", F.lit("key already stored")))
        .unionByName(duplicates.withColumn("reason", F.lit("duplicate key in input")))
    )
    # Fix the rejects against the store as it is before this write.
    rejected = cut_lineage(rejected)
    kept.write.mode("append").parquet(store)
    stored_now = spark.read.parquet(store)
    return stored_now, rejected


def _store_exists(spark: SparkSession, store: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(store)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(store, "_SUCCESS")))
