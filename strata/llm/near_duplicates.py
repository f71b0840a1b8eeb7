"""Group documents whose sets of word shingles overlap by a Jaccard threshold.

1. Texts with equal shingle sets count as one from the start.
2. A linked pair shares many of its smallest shingle hashes. Sets without
   enough hashes in common with others drop out; the rest form families by the
   rarest hashes they share. This step emits one edge per set and hash, never
   the pairs of a group.
3. In each family, a signature tree finds the linked sets, by exact overlap.
4. Connected components over those links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.signature_tree import SignatureTree
from strata.llm.words import ASCII_SPACE, blocks, mix, sequence_hash, slices, windows, words_of
from strata.session import cut_lineage, read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Smallest hashes of a set that are compared first.
SKETCH_HASHES = 48
#: How many of them a pair at 75 percent shares at least. Fewer has a chance of
#: 1e-11 per pair, the order of a hash collision; small sets are compared whole.
SHARED_HASHES = 13
#: Sets of one family that a task holds; larger families are joined block by block.
BLOCK_SETS = 4096


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, in lower case (A-Z).

    A text with fewer words has its whole word sequence as its only shingle, a
    text without words none.
    """
    found: list[np.ndarray] = []
    for _, block in blocks(texts):
        words = words_of(block, ASCII_SPACE, fold_case=True)
        at, hashes = windows(words, size)
        cut = np.searchsorted(at, words.first)
        whole = sequence_hash(words)
        for i, count in enumerate(words.counts):
            found.append(np.unique(hashes[cut[i] : cut[i + 1]]) if count >= size else whole[i : i + min(count, 1)])
    return found


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = shingle_sets(batch.column(1), size)
        content = [int(mix(np.add.reduce(mix(s), keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) for s in sets]
        yield pa.record_batch(
            [batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(content, pa.int64()),
             pa.array([s[:SKETCH_HASHES].view(np.int64) for s in sets], pa.list_(pa.int64()))],
            ["key", "version", "size", "content", "sketch"],
        )


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of the sets that may have a partner.

    Of the hashes that a set has in common with any other, all but the most
    frequent ``need`` - 1 are kept: the rarest hash that a linked pair shares
    is then kept on both sides.
    """
    hashes = sets.select("content", "size", F.explode("sketch").alias("hash"))
    shared = hashes.groupBy("hash").agg(F.count("*").alias("often"), F.min("content").alias("hub")).where("often > 1")
    need = F.least(F.lit(SHARED_HASHES), F.ceil(F.col("size") * percent / 100))
    kept = (
        hashes.join(shared, "hash").groupBy("content", "size")
        .agg(F.sort_array(F.collect_list(F.struct("often", "hash", "hub"))).alias("all"))
        .where(F.size("all") >= need)
        .select("content", F.explode(F.slice("all", F.lit(1), (F.size("all") - need + 1).cast("int"))).alias("h"))
        .select("content", "h.hash")
    )
    hubs = kept.groupBy("hash").agg(F.min("content").alias("hub"))
    return connected_components(kept.join(hubs, "hash").select("content", "hub"))


def _link_families(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Edges between linked sets; the rows of a block pair come together."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    for _, members in groupby(rows(), key=lambda r: r[:3]):
        _, _, _, content, tokens = zip(*members, strict=True)
        linked = SignatureTree([np.frombuffer(t, np.uint64) for t in tokens], percent).link()
        a = np.array(content)
        yield pa.record_batch([pa.array(a), pa.array(a[linked])], ["a", "b"])


def _links(documents: DataFrame, text: str, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Exact links inside the families, as edges between contents."""

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            tokens = pa.array([s.tobytes() for s in shingle_sets(part.column(2), size)], pa.binary())
            yield pa.record_batch([part.column(0), part.column(1), tokens], ["family", "content", "tokens"])

    same = documents["key"].eqNullSafe(families["row"]["key"]) & (documents["version"] == families["row"]["version"])
    members = documents.join(families, same).select("component", "content", text)
    sets = members.mapInArrow(whole_sets, "family bigint, content bigint, tokens binary")
    counts = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    placed = sets.join(counts, sets["family"] == counts["component"]).select("family", "content", "tokens", "blocks", own.alias("own"))
    paired = placed.select(
        "family", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"), "content", "tokens"
    ).select("family", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "content", "tokens")
    together = paired.repartition("family", "x", "y").sortWithinPartitions("family", "x", "y")
    return together.mapInArrow(lambda rows: _link_families(rows, percent), "a bigint, b bigint")


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text",
    size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT,
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Two documents are linked if 100 * intersection >= ``percent`` * union of
    their shingle sets; ``component_id`` is the smallest key reachable by links.
    A null text or one without words has no shingle and is linked with nothing.
    Repeated rows are copies like any other.
    """
    rows = documents.select(
        documents[key].alias("key"), documents[text].alias("text"), F.xxhash64(documents[text]).alias("version")
    )
    kind = rows.schema["key"].dataType.simpleString()
    sets = cut_lineage(rows.mapInArrow(
        lambda batches: _sketches(batches, size), f"key {kind}, version bigint, size bigint, content bigint, sketch array<bigint>"
    ))
    distinct = sets.where("size > 0").groupBy("content", "size").agg(
        F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "version")).alias("row"), F.first("sketch").alias("sketch")
    )
    families = _families(distinct, percent)
    members = cut_lineage(
        families.join(distinct.select("content", "row"), families["node"] == F.col("content")).select("component", "content", "row")
    )
    links = _links(rows, "text", members, size, percent)
    groups = connected_components(links)
    found = sets.join(groups, sets["content"] == groups["node"], "left").select(
        "key", "size", F.when(F.col("size") > 0, F.coalesce("component", "content")).alias("group")
    )
    lowest = found.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("key").alias("lowest"))
    return found.join(lowest, "group", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("lowest", "key").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the smallest ``key``.

    Documents without words all stay. Rows that repeat both key and text are
    copies. A row without a key only goes if its group has a row with one.
    """
    groups = near_duplicate_groups(documents, key, text, **options)
    first = groups.where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("_first")).distinct()
    kept = documents.join(first, documents[key].eqNullSafe(first["_first"]), "left_semi")
    return kept.dropDuplicates([key, text])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
