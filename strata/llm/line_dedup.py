"""Remove lines that most pages of a site share: menus, notices, footers.

For each site, the number of pages that contain a line is divided by the
number of pages of the site. Lines above a ratio are boilerplate of that site
and are dropped from its pages; the same line stays on other sites. Copies and
near copies of a page count as one page together, so what they have in common
is not taken for boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.near_duplicates import shingle_sets
from strata.llm.words import slices
from strata.session import cut_lineage, read_table

MAX_RATIO = 0.5
MIN_PAGES = 3
#: Smallest shingle hashes that stand for a page, and the part of them that near copies share.
SKETCH_HASHES = 24
COPY_SHARE = 2 / 3


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _copy_weights(texts: DataFrame) -> DataFrame:
    """``page`` and ``weight`` of the pages with near copies on their site: 1 / copies.

    A page has as many copies as there are pages that hold the hashes of its
    sketch, measured at the hash that ``COPY_SHARE`` of the sketch reaches. A
    menu that fills less of the page than that makes no copies.
    """

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [s[:SKETCH_HASHES].view(np.int64) for s in shingle_sets(batch.column(2))]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))], ["page", "place", "sketch"]
            )

    pages = (
        texts.select("page", F.xxhash64("site").alias("place"), "text")
        .mapInArrow(sketches, "page bigint, place bigint, sketch array<bigint>")
        .groupBy("page", "place").agg(F.first("sketch").alias("sketch"))
    )
    need = F.ceil(F.size("sketch") * COPY_SHARE).cast("int")
    hashes = pages.select("page", "place", need.alias("need"), F.explode("sketch").alias("hash"))
    shared = hashes.groupBy("place", "hash").agg(F.count("*").alias("often")).where("often > 1")
    return (
        hashes.join(shared, ["place", "hash"]).groupBy("page", "need")
        .agg(F.sort_array(F.collect_list("often"), asc=False).alias("often"))
        .where(F.size("often") >= F.col("need"))
        .select("page", (1 / F.element_at("often", F.col("need"))).alias("weight"))
    )


def boilerplate_lines(
    pages: DataFrame, site: str = "source", text: str = "text",
    max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Lines of each site that stand on more than ``max_ratio`` of its pages.

    Pages with the same text count once, and near copies share the weight of
    one page, so copies of a page do not turn its own content into
    boilerplate. A line must also stand on ``min_pages`` pages: on a site of
    few pages a ratio says nothing. Outer spaces of a line are ignored, and
    blank lines are never boilerplate. Pages without a site form one site.
    Returns ``site``, ``line`` (a hash), ``pages``, ``total``.
    """
    texts = pages.select(
        F.col(site).alias("site"), F.col(text).alias("text"), F.xxhash64(F.col(site), F.col(text)).alias("page")
    ).where(F.col("text").isNotNull())
    copies = cut_lineage(_copy_weights(texts))
    # Rounding makes the sums independent of their order.
    weight = F.round(F.sum(F.coalesce("weight", F.lit(1.0))), 3)
    totals = texts.select("site", "page").distinct().join(copies, "page", "left").groupBy("site").agg(weight.alias("total"))
    filled = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    lines = texts.select("site", "page", F.array_distinct(F.transform(filled, _line_key)).alias("lines"))
    counts = (
        lines.groupBy("page").agg(F.first("site").alias("site"), F.first("lines").alias("lines"))
        .join(copies, "page", "left")
        .select("site", "weight", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(weight.alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    return (
        counts.alias("c")
        .join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
        .where(F.col("pages") > max_ratio * F.col("total"))
        .select("c.site", "line", "pages", "total")
    )


def drop_boilerplate_lines(
    pages: DataFrame, site: str = "source", text: str = "text",
    max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``pages`` without the boilerplate lines of their site.

    Returns all columns of ``pages``, with ``text`` rewritten, and the struct
    ``line_dedup`` with the numbers of ``lines`` and of ``dropped`` lines. All
    rows stay: a page of boilerplate only becomes an empty text, and a null
    text stays null, with no lines.

    A site has at most (lines per page / ``max_ratio``) boilerplate lines, so
    they travel as one short array per site. The planner broadcasts that table
    if it is small; otherwise large sites are split by the skew-join rule.
    """
    found = boilerplate_lines(pages, site, text, max_ratio, min_pages)
    per_site = found.groupBy("site").agg(F.collect_set("line").alias("drop"))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"))
    joined = rows.alias("p").join(
        per_site.alias("s"), F.col(f"p.row.`{site}`").eqNullSafe(F.col("s.site")), "left"
    )
    lines = F.split(F.col(f"row.`{text}`"), "\n")
    kept = F.when(F.col("drop").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains(F.col("drop"), _line_key(line)))
    )
    cut = joined.select("row", lines.alias("lines"), kept.alias("kept"))
    columns = [
        F.array_join("kept", "\n").alias(c) if c == text else F.col(f"row.`{c}`").alias(c)
        for c in pages.columns if c != "line_dedup"
    ]
    report = F.struct(
        F.coalesce(F.size("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("dropped"),
    )
    return cut.select(*columns, report.alias("line_dedup"))


def site_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source, and how many it lost."""
    cleaned = drop_boilerplate_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "line_dedup.lines", "line_dedup.dropped")
