"""Student import and lookup jobs over the raw student CSV table ``student_rows``."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from strata.operators import students as st
from strata.session import read_table, work_path
from strata.sources import formats, records

COURSE = 101
GPA_THRESHOLD = 3.5


def typed_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.parse_students(read_table(spark, tables_dir, "student_rows"))


def parse_student_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed student records."""
    return typed_students(spark, tables_dir)


_COURSES = r"regexp_replace(regexp_replace(CourseIDs, '^\s*\[|\]\s*$', '', 'g'), '\s', '', 'g')"

PARSE_STUDENT_ROWS_SQL = rf"""
SELECT TRY_CAST(trim(ID) AS INTEGER) AS id, FirstName AS first_name, LastName AS last_name,
       CAST(try_strptime(trim(DateOfBirth), '%d/%m/%Y') AS DATE) AS birth_date,
       CASE WHEN {_COURSES} = '' THEN []::INTEGER[]
            ELSE list_transform(string_split({_COURSES}, ','), lambda x: TRY_CAST(x AS INTEGER))
       END AS course_ids,
       TRY_CAST(trim(GPA) AS DOUBLE) AS gpa
FROM student_rows
"""

_TYPED = f"typed AS ({PARSE_STUDENT_ROWS_SQL})"


def students_in_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of students enrolled in course 101."""
    return st.students_in_course(typed_students(spark, tables_dir), COURSE)


STUDENTS_IN_COURSE_SQL = f"""
WITH {_TYPED}
SELECT DISTINCT id, first_name, last_name FROM typed
WHERE id IS NOT NULL AND list_contains(course_ids, 101)
"""


def students_by_gpa_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students with GPA at least 3.5."""
    return st.students_by_gpa(typed_students(spark, tables_dir), GPA_THRESHOLD, inclusive=True)


STUDENTS_BY_GPA_INCLUSIVE_SQL = f"""
WITH {_TYPED}
SELECT DISTINCT id, first_name, last_name, gpa FROM typed WHERE id IS NOT NULL AND gpa >= 3.5
"""


def students_by_gpa_exclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students with GPA strictly above 3.5."""
    return st.students_by_gpa(typed_students(spark, tables_dir), GPA_THRESHOLD, inclusive=False)


STUDENTS_BY_GPA_EXCLUSIVE_SQL = f"""
WITH {_TYPED}
SELECT DISTINCT id, first_name, last_name, gpa FROM typed WHERE id IS NOT NULL AND gpa > 3.5
"""


def course_enrollment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct students per course."""
    return st.course_enrollment_counts(typed_students(spark, tables_dir))


COURSE_ENROLLMENT_COUNTS_SQL = f"""
WITH {_TYPED}, enrolled AS (
  SELECT unnest(course_ids) AS course, id FROM typed WHERE id IS NOT NULL)
SELECT course, CAST(count(DISTINCT id) AS BIGINT) AS students
FROM enrolled WHERE course IS NOT NULL GROUP BY course
"""


def numbered_course_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered, labelled roster of course 101."""
    return st.numbered_roster(typed_students(spark, tables_dir), COURSE)


NUMBERED_COURSE_ROSTER_SQL = f"""
WITH {_TYPED}, roster AS (
  SELECT DISTINCT id, first_name, last_name FROM typed
  WHERE id IS NOT NULL AND list_contains(course_ids, 101))
SELECT CAST(row_number() OVER w AS INTEGER) AS position, id, first_name, last_name,
       CAST(row_number() OVER w AS VARCHAR) || '. ' || first_name || ' ' || last_name AS label
FROM roster
WINDOW w AS (ORDER BY last_name COLLATE "C", first_name COLLATE "C", id)
"""


def student_records_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load typed students into a fresh keyed store and return what it holds."""
    store = work_path(spark, "student_store")
    stored, _rejected = st.insert_unique(spark, typed_students(spark, tables_dir), store, "id")
    return stored.select(*st.STUDENT_COLUMNS)


def run_import(
    spark: SparkSession, csv_path: str, store: str, course: int = COURSE, gpa: float = GPA_THRESHOLD
) -> dict[str, DataFrame]:
    """Import a student CSV (header, fields as strings) into ``store``.

    Returns the stored rows, the rejected rows with their reason, and the
    course and GPA lookups run on the store.
    """
    raw = formats.read_csv(spark, csv_path, records.STUDENT_CSV_SCHEMA, header=True)
    stored, rejected = st.insert_unique(spark, records.parse_students(raw), store, "id")
    return {
        "stored": stored,
        "rejected": rejected,
        "in_course": st.students_in_course(stored, course),
        "gpa_at_least": st.students_by_gpa(stored, gpa, inclusive=True),
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Import students into a keyed store")
    parser.add_argument("csv")
    parser.add_argument("store")
    parser.add_argument("--course", type=int, default=COURSE)
    parser.add_argument("--gpa", type=float, default=GPA_THRESHOLD)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("student-import").getOrCreate()
    for name, df in run_import(spark, args.csv, args.store, args.course, args.gpa).items():
        print(name)
        df.show(truncate=False)


if __name__ == "__main__":
    main()
