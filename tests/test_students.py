"""Student parsing, lookups, roster numbering and the keyed store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from oracle import assert_same, duck

from strata.operators import students as st
from strata.operators.ranking import global_row_number
from strata.plans import students
from strata.sources import records

CASES = [
    (students.parse_student_rows, students.PARSE_STUDENT_ROWS_SQL),
    (students.students_in_course, students.STUDENTS_IN_COURSE_SQL),
    (students.students_by_gpa_inclusive, students.STUDENTS_BY_GPA_INCLUSIVE_SQL),
    (students.students_by_gpa_exclusive, students.STUDENTS_BY_GPA_EXCLUSIVE_SQL),
    (students.course_enrollment_counts, students.COURSE_ENROLLMENT_COUNTS_SQL),
    (students.numbered_course_roster, students.NUMBERED_COURSE_ROSTER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


RAW = "ID string, FirstName string, LastName string, DateOfBirth string, CourseIDs string, GPA string"


def test_parse_edge_cases(spark):
    raw = spark.createDataFrame(
        [("1", "Ada", "Reed", "5/9/2001", "[101, 104]", "3.5"),
         ("x", "Bo", "Lee", "31/2/2001", "103", ""),
         ("2", "Cy", "Ng", "", "[]", "4.0")],
        RAW,
    )
    rows = records.parse_students(raw).collect()
    assert rows[0]["birth_date"] == dt.date(2001, 9, 5) and rows[0]["course_ids"] == [101, 104]
    assert rows[1]["id"] is None and rows[1]["birth_date"] is None
    assert rows[1]["course_ids"] == [103] and rows[1]["gpa"] is None
    assert rows[2]["course_ids"] == [] and rows[2]["birth_date"] is None


def test_gpa_threshold_modes(spark):
    raw = spark.createDataFrame([("1", "A", "B", "1/1/2000", "[101]", "3.5")], RAW)
    typed = records.parse_students(raw)
    assert st.students_by_gpa(typed, 3.5, inclusive=True).count() == 1
    assert st.students_by_gpa(typed, 3.5, inclusive=False).count() == 0


def test_keyed_store_rejects_and_reruns(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="strata-store-"), "students")
    first = spark.createDataFrame([("1", "A", "B", "1/1/2000", "[101]", "3.0")], RAW)
    stored, rejected = st.insert_unique(spark, records.parse_students(first), store)
    assert stored.count() == 1 and rejected.count() == 0
    incoming = spark.createDataFrame(
        [("1", "A", "B", "1/1/2000", "[101]", "3.0"), ("2", "C", "D", "1/1/2000", "[102]", "3.1"),
         ("2", "C", "D", "1/1/2000", "[102]", "3.9"), (None, "E", "F", "", "[]", "")],
        RAW,
    )
    stored, rejected = st.insert_unique(spark, records.parse_students(incoming), store)
    assert sorted(r["id"] for r in stored.collect()) == [1, 2]
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["duplicate key in input", "key already stored", "null key"]
    stored, rejected = st.insert_unique(spark, records.parse_students(incoming), store)
    assert stored.count() == 2 and rejected.count() == 4


def test_import_keeps_one_row_per_id(spark, odd_dir):
    stored = students.student_records_import(spark, odd_dir)
    typed = students.typed_students(spark, odd_dir).filter("id is not null")
    by_id: dict[int, set] = {}
    for r in typed.collect():
        by_id.setdefault(r["id"], set()).add(tuple(tuple(v) if isinstance(v, list) else v for v in r))
    got = stored.collect()
    assert len(got) == len(by_id) == len({r["id"] for r in got})
    for r in got:
        assert tuple(tuple(v) if isinstance(v, list) else v for v in r) in by_id[r["id"]]


def test_global_row_number_is_dense(spark):
    df = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 1000 AS k")
    numbered = global_row_number(df, ["k"], "pos", partitions=7)
    rows = numbered.collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, 1001))
    assert all(r["pos"] == r["k"] + 1 for r in rows)
