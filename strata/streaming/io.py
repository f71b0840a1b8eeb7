"""Stream sources and idempotent micro-batch sinks.

Sources: a socket of text lines, a message topic, or a folder of files that
arrive over time.  Any Parquet table folder can be replayed as a file stream,
which is how the jobs run without a live feed.

Sinks write each micro-batch below ``<out>/stream=<id>/batch_id=<n>`` with
overwrite, so a micro-batch that is replayed after a failure rewrites its own
folder instead of adding a second copy.  The id belongs to the checkpoint: a
stream with a new checkpoint adds to the output and replaces nothing.  Together with the query checkpoint this gives
exactly-once results in the sink.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
STREAM = "stream"
_QUERY_ID = "sql.streaming.queryId"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


# --------------------------------------------------------------------------- sources


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Replay the Parquet table ``<tables_dir>/<name>.parquet`` as a file stream.

    The table may be one file or a folder of part files.
    """
    table = os.path.join(tables_dir, f"{name}.parquet")
    schema = spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, path = hadoop_path(spark, table)
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def write_feed(rows: DataFrame, folder: str, order: str, files: int) -> None:
    """Lay rows out as ``files`` files, by rising ``order``, to be replayed as so many arrivals."""
    rows.repartitionByRange(files, order).write.parquet(folder)


def folder_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                  max_files: int | None = None) -> DataFrame:
    """Files arriving in ``folder``, oldest first, as a stream."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket as ``value`` with their arrival time ``received_at``."""
    lines = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return lines.select("value", F.col("timestamp").alias("received_at"))


def topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to a message topic; expired offsets are skipped, not fatal."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "false")
        .load()
    )


# --------------------------------------------------------------------------- sinks


def batch_writer(
    out_dir: str, partition_by: Sequence[str] = (), snapshots: bool = False
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder.

    With ``snapshots``, every batch replaces all before it: the writer then
    removes the snapshots that it wrote itself, but for the last two.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty(_QUERY_ID) or "batch"
        target = os.path.join(out_dir, f"{STREAM}={stream}", f"{BATCH}={batch_id}")
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        if snapshots and target not in written:
            written.append(target)
            while len(written) > 2:
                fs, path = hadoop_path(spark, written.pop(0))
                fs.delete(path, True)

    return write


def write_once(rows: DataFrame, folder: str, name: str) -> None:
    """Write ``rows`` as ``<folder>/<name>`` in one step, unless it is there already.

    For folders that another stream reads: it sees a replayed batch once.
    """
    spark = rows.sparkSession
    fs, target = hadoop_path(spark, f"{folder}/{name}")
    if fs.exists(target):
        return
    draft = f"{folder}/_drafts/{uuid.uuid4().hex}"
    rows.write.parquet(draft)
    if not fs.rename(hadoop_path(spark, draft)[1], target):
        raise RuntimeError(f"{target} could not be written")


def fan_out(*sinks: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One ``foreachBatch`` feeding several sinks from a single read of the source."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def console(rows: int = 20) -> Callable[[DataFrame, int], None]:
    """Print the first rows of each micro-batch, as a console sink does."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)

    return show


def _batches(spark: SparkSession, out_dir: str) -> list[str]:
    """Folders of all complete micro-batches, in the order they were written."""
    fs, path = hadoop_path(spark, out_dir)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"{STREAM}=*/{BATCH}=*/_SUCCESS")
    found = []
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath().getParent()
        found.append((status.getModificationTime(), int(folder.getName().split("=", 1)[1]), folder.toString()))
    return [folder for _, _, folder in sorted(found)]


def latest_snapshot(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The last complete-mode snapshot written by :func:`batch_writer`."""
    folders = _batches(spark, out_dir)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folders[-1])


def all_batches(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Every micro-batch written by :func:`batch_writer`, with its ``batch_id``."""
    folders = _batches(spark, out_dir)
    if not folders:
        return spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0).cast("int"))
    full = schema
    if BATCH not in schema.fieldNames():
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.IntegerType())])
    full = T.StructType(list(full.fields) + [T.StructField(STREAM, T.StringType())])
    return spark.read.schema(full).option("basePath", out_dir).parquet(*folders).drop(STREAM)


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Final value of each key from an update-mode log: the row of its last batch.

    An aggregate (``max_by`` on the batch id), so a key updated in many batches
    is folded map-side.
    """
    values = [c for c in updates.columns if c not in keys and c != BATCH]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_last")
    )
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def run_until_caught_up(query) -> None:
    """Block until an ``availableNow`` query has drained its source."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
