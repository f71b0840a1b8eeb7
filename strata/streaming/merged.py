"""Merge the small files of a store that a stream keeps adding to.

A stream writes each micro-batch to a folder of its own, so a store gathers
many small files. A merge writes their rows to larger files and then a new
list of the valid ones: which merged folders hold each day, and up to which
batch of each stream they reach. The list appears in one step, by a rename.
Readers take the newest list and the batches after it, so they see every row
once, whether a merge is under way, done or was stopped half way. Replaced
files stay where they are, for readers that started before.

One merge runs at a time; streams and readers need not wait for it.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.streaming.io import BATCH, STREAM, hadoop_path

MERGED = "_merged"
FILE_ROWS = 1_000_000


def _path(spark: SparkSession, *parts: str):
    return hadoop_path(spark, "/".join(parts))


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = _path(spark, pattern)
    return [s.getPath().getName() for s in fs.globStatus(path) or [] if s.isDirectory()]


def _newest_list(spark: SparkSession, store: str) -> dict:
    """``number``, ``reach`` (last merged batch by stream) and ``days`` (the folder and rows of each day)."""
    fs, pattern = _path(spark, store, MERGED, "list-*.json")
    numbers = [int(s.getPath().getName()[5:-5]) for s in fs.globStatus(pattern) or []]
    if not numbers:
        return {"number": 0, "reach": {}, "days": {}}
    text = spark.read.text(f"{store}/{MERGED}/list-{max(numbers)}.json", wholetext=True).first()[0]
    return json.loads(text)


def _write_list(spark: SparkSession, store: str, found: dict) -> None:
    fs, target = _path(spark, store, MERGED, f"list-{found['number']}.json")
    _, draft = _path(spark, store, MERGED, f".list-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(found).encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another merge of {store} has finished meanwhile")


def _new_batches(spark: SparkSession, store: str, reach: dict[str, int]) -> dict[str, list[int]]:
    """Complete batches after ``reach``, by stream. Batch numbers have no gaps."""
    found = {}
    for folder in _folders(spark, f"{store}/{STREAM}=*"):
        number = reach.get(folder, -1) + 1
        numbers = []
        while True:
            fs, done = _path(spark, store, folder, f"{BATCH}={number}", "_SUCCESS")
            if not fs.exists(done):
                break
            numbers.append(number)
            number += 1
        if numbers:
            found[folder] = numbers
    return found


def _read(spark: SparkSession, schema: T.StructType, base: str, folders: Iterable[str]) -> DataFrame:
    """Rows below the folders; a ``day`` folder gives the column ``day``."""
    paths = [f"{base}/{f}" for f in folders]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.fieldNames())


def _batch_rows(spark: SparkSession, store: str, schema: T.StructType, batches: dict[str, list[int]]) -> DataFrame:
    return _read(spark, schema, store, (f"{s}/{BATCH}={n}" for s, numbers in batches.items() for n in numbers))


def _day_folder(day: str | None) -> str:
    return f"day={day or '__HIVE_DEFAULT_PARTITION__'}"


def _merged_rows(spark: SparkSession, store: str, schema: T.StructType, days: dict[str, dict]) -> DataFrame:
    # The version folder reads as a partition column, which the schema leaves out.
    return _read(spark, schema, f"{store}/{MERGED}", (f"{d['version']}/{_day_folder(day)}" for day, d in days.items()))


def read_merged(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """Every row of the store once: the merged files and the batches after them."""
    known = _newest_list(spark, store)
    later = _new_batches(spark, store, known["reach"])
    merged = _merged_rows(spark, store, schema, known["days"])
    return merged.union(_batch_rows(spark, store, schema, later)) if later else merged


def merge_small_files(spark: SparkSession, store: str, schema: T.StructType, file_rows: int = FILE_ROWS) -> int:
    """Merge the batches that came since the last merge; returns how many there were.

    Only days with new rows are written again, each as one file for every
    started ``file_rows`` rows. Stopped at any point, a merge leaves the store as
    it was: its files count only once the new list is there.
    """
    known = _newest_list(spark, store)
    batches = _new_batches(spark, store, known["reach"])
    if not batches:
        return 0
    new = _batch_rows(spark, store, schema, batches)
    added = {str(r.day or ""): r.n for r in new.groupBy("day").agg(F.count("*").alias("n")).collect()}
    old = {day: d for day, d in known["days"].items() if day in added}
    rows = {day: n + old.get(day, {"rows": 0})["rows"] for day, n in added.items()}
    number = known["number"] + 1
    version = f"version={number}-{uuid.uuid4().hex}"
    if rows:
        _write_days(new.union(_merged_rows(spark, store, schema, old)), rows, file_rows, f"{store}/{MERGED}/{version}")
    reach = known["reach"] | {stream: numbers[-1] for stream, numbers in batches.items()}
    days = known["days"] | {day: {"version": version, "rows": n} for day, n in rows.items()}
    _write_list(spark, store, {"number": number, "reach": reach, "days": days})
    return sum(map(len, batches.values()))


def files_per_day(rows: DataFrame) -> DataFrame:
    """``day``, ``rows`` and the ``files`` that a reader of the day opens."""
    files = rows.select("day", F.input_file_name().alias("file")).groupBy("day", "file").agg(F.count("*").alias("n"))
    return files.groupBy("day").agg(F.sum("n").alias("rows"), F.count("*").cast("int").alias("files"))


def merge_while_running(query, spark: SparkSession, store: str, schema: T.StructType, seconds: float = 60) -> None:
    """Merge every ``seconds`` while the stream ``query`` runs, and once after its end."""
    running = True
    while running:
        running = not query.awaitTermination(seconds)
        merge_small_files(spark, store, schema)


def _write_days(found: DataFrame, rows: dict[str, int], file_rows: int, target: str) -> None:
    """Write each day in as many files as it needs, every file by a task of its own."""
    spark = found.sparkSession
    files, first = [], 0
    for day, n in rows.items():
        files.append((day, first, math.ceil(n / file_rows)))
        first += files[-1][2]
    places = spark.createDataFrame(files, "name string, first int, files int")
    name = F.coalesce(F.col("day").cast("string"), F.lit(""))
    turn = F.pmod(F.xxhash64(*[c for c in found.columns if c != "day"]), F.col("files"))
    placed = found.join(F.broadcast(places), name == F.col("name")).withColumn("_file", (F.col("first") + turn).cast("int"))
    # Range partitions with one file number each, whatever their sizes are.
    ids = placed.repartitionById(first, "_file")
    ids.select(*found.columns).write.partitionBy("day").option("maxRecordsPerFile", 0).parquet(target)
