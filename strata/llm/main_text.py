"""Extract the main text of web pages with a style tree per site.

The pages of a host are merged: elements with the same tags and classes from
the root on form one node of the site's tree. How much a node matters follows
from two entropies over the host's pages. One is that of its presentation, the
ways in which its surroundings are laid out, the other that of its content,
the texts that it holds. A text that most pages repeat is a node of its own.
Nodes that hardly vary are menus, notices and the like in disguise, and are
cut from every page. Parts that say what they are (navigation, adverts, forms,
comments, ...) are left out before that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.page_blocks import Page, hashed
from strata.session import cut_lineage, read_table

#: Nodes below this importance (0 to 1) are cut.
MIN_IMPORTANCE = 0.3
#: What the content counts for; the rest is presentation.
CONTENT_SHARE = 0.9
#: Fewer pages than this show no pattern.
MIN_PAGES = 3
#: Up to so many cut nodes (24 bytes each) are sent to every task; beyond that, pages are joined with them by site.
BROADCAST_NODES = 1_000_000

TEXT, LAYOUT, PAGE = 0, 1, 2


def host_of(url: Column) -> Column:
    """The host that a URL names, in lower case; null without one."""
    found = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.when(found != "", found)


def _node_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page shows at each of its nodes, once per page."""
    for batch in batches:
        rows: list[tuple[int, ...]] = []
        for site, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            page = Page(html)
            heading = hashed(page.heading or html or "")
            facts = set()
            for block in page.blocks:
                facts.add((block.place, TEXT, hashed(block.text)))
                facts.add((block.place, LAYOUT, hashed("\n".join(block.siblings))))
                facts.add((block.place, PAGE, 0))
            rows += [(site, *fact, heading) for fact in facts]
        if rows:
            yield pa.record_batch([pa.array(np.array(c, np.int64)) for c in zip(*rows, strict=True)], ["site", "node", "kind", "value", "heading"])


def unimportant_nodes(pages: DataFrame, url: str = "url", html: str = "html", min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """``site`` (a hash of the host), ``node`` and ``text`` (a hash) of what is cut; without ``text`` the whole node.

    Pages with the same heading count as one, so copies of an article do not
    make its text look like a notice.
    """
    host = host_of(pages[url])
    rows = pages.where(host.isNotNull() & pages[html].isNotNull()).select(F.xxhash64(host).alias("site"), pages[html])
    facts = rows.mapInArrow(_node_facts, "site bigint, node bigint, kind bigint, value bigint, heading bigint").distinct()
    counts = cut_lineage(facts.groupBy("site", "node", "kind", "value").agg(F.count("*").alias("n")))

    def of(kind: int, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    n = F.col("n")
    nodes = counts.groupBy("site", "node").agg(
        F.max(of(PAGE, n)).alias("pages"),
        F.avg(of(TEXT, F.log(n))).alias("repeated"),
        F.sum(of(LAYOUT, n)).alias("layouts"),
        F.sum(of(LAYOUT, n * F.log(n))).alias("alike"),
    ).where(F.col("pages") >= MIN_PAGES)
    most = F.log("pages")
    layout = (F.log("layouts") - F.col("alike") / F.col("layouts")) / most

    def importance(repeated: Column) -> Column:
        return CONTENT_SHARE * (1 - repeated / most) + (1 - CONTENT_SHARE) * layout

    whole = nodes.where(importance(F.col("repeated")) < min_importance).select("site", "node", F.lit(None).cast("bigint").alias("text"))
    frequent = counts.where((F.col("kind") == TEXT) & (n >= MIN_PAGES)).select("site", "node", "value", "n")
    texts = (
        frequent.join(nodes, ["site", "node"])
        .where((2 * n > F.col("pages")) & (importance(F.log(n)) < min_importance))
        .select("site", "node", F.col("value").alias("text"))
    )
    return whole.union(texts)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` of every page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks in page order. A null page or one
    without main text has an empty text. Repeated rows count once when a site is
    learned and each have their row. A page whose URL names no host is judged alone.
    """
    nodes = cut_lineage(unimportant_nodes(pages, url, html))
    cut = nodes.groupBy("site").agg(F.collect_list(F.struct("node", "text")).alias("cut"))
    if nodes.count() <= BROADCAST_NODES:
        cut = F.broadcast(cut)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = []
                for html, drop in zip(part.column(2), part.column(3), strict=True):
                    nodes = {(n["node"], n["text"]) for n in drop.as_py() or ()}
                    kept = [
                        b.text for b in Page(html.as_py()).blocks
                        if not nodes or ((b.place, None) not in nodes and (b.place, hashed(b.text)) not in nodes)
                    ]
                    texts.append("\n".join(kept))
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], ["key", "url", "text"])

    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"), pages[html].alias("html"), F.xxhash64(host_of(pages[url])).alias("place"))
    joined = rows.join(cut, rows["place"] == cut["site"], "left").select("key", "url", "html", "cut")
    kind = rows.schema["key"].dataType.simpleString()
    return joined.mapInArrow(extract, f"key {kind}, url string, text string").toDF(key, url, "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
