"""Readers and writers for the file formats the jobs exchange.

Text, JSON lines and CSV are read with declared schemas where the job knows
its fields, so no extra pass is spent inferring them; inference stays an
option for exploratory use.  Writers produce folders of part files, the
natural unit of a distributed write.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHOP_CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_fname", T.StringType()),
        T.StructField("customer_lname", T.StringType()),
        T.StructField("customer_street", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_zipcode", T.StringType()),
    ]
)

SHOP_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("order_customer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
    ]
)


# --------------------------------------------------------------------------- text


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``value`` per text line of the files below ``path``."""
    return spark.read.text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per whole file: ``path`` and its full ``text``.

    Each file is one split, so a folder of many files reads in parallel; a
    single huge file is one task, as it must be to stay whole.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")
    )


def write_lines(df: DataFrame, path: str, columns: list[str], sep: str = ",") -> None:
    """Write ``col1<sep>col2...`` text lines, one per row."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in columns])
    df.select(line.alias("value")).write.text(path)


# --------------------------------------------------------------------------- JSON and CSV


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; the schema is inferred only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def encode_json(df: DataFrame, column: str = "value") -> DataFrame:
    """Each row as one JSON object string; null fields are left out."""
    return df.select(F.to_json(F.struct(*df.columns)).alias(column))


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as a JSON-lines folder, nulls kept as explicit fields."""
    df.write.option("ignoreNullFields", "false").json(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Quoted CSV that keeps outer spaces and doubles inner quotes."""
    (
        df.write.option("header", header).option("quote", '"')
        .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = True,
    infer: bool = False,
) -> DataFrame:
    """Quoted CSV; doubled quotes inside a field are read as one quote.

    With ``schema`` the fields are typed as declared; otherwise they stay
    strings unless ``infer`` asks for a typing pass over the data.
    """
    reader = spark.read.option("header", header).option("quote", '"').option("escape", '"')
    reader = reader.option("multiLine", False).option("ignoreLeadingWhiteSpace", False)
    reader = reader.option("ignoreTrailingWhiteSpace", False)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


# --------------------------------------------------------------------------- archives


def _zip_first_member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    chunk = 10_000
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                names = archive.namelist()
                if not names:
                    continue
                with archive.open(names[0]) as member:
                    text = io.TextIOWrapper(member, encoding="utf-8", newline=None)
                    rows: list[str] = []
                    for line in text:
                        rows.append(line.strip())
                        if len(rows) >= chunk:
                            yield pd.DataFrame({"path": path, "value": rows})
                            rows = []
                    if rows:
                        yield pd.DataFrame({"path": path, "value": rows})


def read_zip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stripped UTF-8 lines of the first member of every ZIP archive at ``path``.

    Archives cannot be split, so each is decoded by one task, streaming its
    lines out in chunks; the result is then spread over the cluster.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    lines = archives.mapInPandas(_zip_first_member_lines, "path string, value string")
    return lines.repartition(spark.sparkContext.defaultParallelism)


# --------------------------------------------------------------------------- stores


def read_collection(spark: SparkSession, location: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan a document collection; Parquet folders by default, any source by name."""
    return spark.read.format(fmt).options(**options).load(location)


def append_collection(df: DataFrame, location: str, fmt: str = "parquet", **options) -> None:
    """Append rows to a document collection."""
    df.write.format(fmt).options(**options).mode("append").save(location)
