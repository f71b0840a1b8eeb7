"""Merging the small files of a tweet store while it is written and read."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from strata.session import work_path
from strata.streaming import io, merged
from strata.streaming import tweets as st

SCHEMA = "id long, text string, day date"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(st.tweet_store_compaction(spark, tables), duck(tables), st.TWEET_STORE_COMPACTION_SQL)


def batch(spark, first: int, rows: int = 10):
    day = F.when(F.col("id") % 3 == 0, F.lit("2024-01-01")).when(F.col("id") % 3 == 1, F.lit("2024-01-02")).cast("date")
    return spark.range(first, first + rows).select("id", F.lit("same").alias("text"), day.alias("day"))


def ids(rows):
    return sorted(r.id for r in rows.select("id").collect())


def test_every_row_is_read_once_at_any_moment(spark, monkeypatch):
    store = work_path(spark, "test-merge")
    schema = batch(spark, 0).schema
    write = io.batch_writer(store, partition_by=["day"])
    assert ids(merged.read_merged(spark, store, schema)) == [] and merged.merge_small_files(spark, store, schema) == 0
    for number in range(4):
        write(batch(spark, 10 * number), number)
    before = merged.read_merged(spark, store, schema)
    assert ids(before) == list(range(40))

    with monkeypatch.context() as stopped:  # a merge that ends after its files, before its list
        def stop(*_):
            raise KeyboardInterrupt

        stopped.setattr(merged, "_write_list", stop)
        with pytest.raises(KeyboardInterrupt):
            merged.merge_small_files(spark, store, schema)
    assert ids(merged.read_merged(spark, store, schema)) == list(range(40))

    assert merged.merge_small_files(spark, store, schema) == 4
    assert ids(before) == list(range(40))  # a reader that started earlier
    write(batch(spark, 40), 4)
    write(batch(spark, 40), 4)  # a batch that is written again after a failure
    write(batch(spark, 50, 0), 5)
    assert ids(merged.read_merged(spark, store, schema)) == list(range(50))
    assert merged.merge_small_files(spark, store, schema) == 2 and merged.merge_small_files(spark, store, schema) == 0
    found = merged.read_merged(spark, store, schema)
    assert ids(found) == list(range(50)) and found.dtypes == before.dtypes
    files = merged.files_per_day(found).collect()
    assert [f.files for f in files] == [1, 1, 1]
    write(batch(spark, 50, 0), 6)
    assert merged.merge_small_files(spark, store, schema) == 1
    assert ids(found.where("day is null")) == [i for i in range(50) if i % 3 == 2]


def test_large_days_take_more_files(spark):
    store = work_path(spark, "test-merge")
    rows = batch(spark, 0, 90)
    io.batch_writer(store, partition_by=["day"])(rows, 0)
    merged.merge_small_files(spark, store, rows.schema, file_rows=12)
    found = merged.read_merged(spark, store, rows.schema)
    files = merged.files_per_day(found).collect()
    assert ids(found) == list(range(90)) and all(2 <= f.files <= 3 for f in files)
