"""Text annotation jobs over ``corpus_files`` and the name list ``entity_names``.

Stages run in order: clean, split sentences, tokenize, correct spelling,
embed, tag entities, chunk entities.  Tokens are materialised once in the
checkpoint folder (keeping their partitioning by sentence), because spelling,
vectors, tags and chunks all read them.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import annotate as an
from strata.operators import similar_words as sw
from strata.operators.name_tagger import NameTagger, find_names, learn_names
from strata.operators.ranking import global_row_number
from strata.session import cut_lineage, read_table, work_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_files").select("path", "text")


def names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "entity_names")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.by_document(an.clean_documents(documents(spark, tables_dir)))


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(an.tokenize(_cleaned(spark, tables_dir)))


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with whitespace collapsed and trimmed."""
    return an.clean_documents(documents(spark, tables_dir))


CLEAN_DOCUMENTS_SQL = r"""
SELECT path, trim(regexp_replace(text, '\s+', ' ', 'g'), ' ') AS text FROM corpus_files
"""


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of the cleaned documents with offsets."""
    return an.split_sentences(_cleaned(spark, tables_dir))


# Sentence ends are marked with U+0000 (the space after the mark is dropped),
# then the text is split there.
SPLIT_SENTENCES_SQL = r"""
WITH cleaned AS (""" + CLEAN_DOCUMENTS_SQL + r"""),
parts AS (
  SELECT path, string_split(regexp_replace(text, '([.!?]) ', '\1' || chr(0), 'g'), chr(0)) AS s
  FROM cleaned WHERE text <> ''),
sentences AS (
  SELECT path, unnest(s) AS text, unnest(range(0, len(s))) AS sentence FROM parts)
SELECT path, CAST(sentence AS INTEGER) AS sentence,
       CAST(coalesce(sum(length(text) + 1) OVER w, 0) AS INTEGER) AS begin,
       CAST(coalesce(sum(length(text) + 1) OVER w, 0) + length(text) - 1 AS INTEGER) AS "end",
       text
FROM sentences
WINDOW w AS (PARTITION BY path ORDER BY sentence ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every sentence with offsets."""
    return an.tokenize(_cleaned(spark, tables_dir))


TOKENIZE_DOCUMENTS_SQL = r"""
WITH cleaned AS (""" + CLEAN_DOCUMENTS_SQL + r"""),
parts AS (
  SELECT path, regexp_extract_all(text, '(?i:e-mail)|[\p{L}\p{Nd}\p{M}''’]+|\S| ') AS p FROM cleaned),
pieces AS (SELECT path, unnest(p) AS piece, unnest(range(0, len(p))) AS pos FROM parts),
marked AS (
  SELECT *, (piece = ' ' AND lag(piece) OVER (PARTITION BY path ORDER BY pos) IN ('.', '!', '?'))
              AS ends_sentence
  FROM pieces),
located AS (
  SELECT path, piece, piece = ' ' AS sp,
         coalesce(sum(length(piece)) OVER before, 0) AS begin,
         sum(CASE WHEN ends_sentence THEN 1 ELSE 0 END) OVER upto AS sentence,
         sum(CASE WHEN piece = ' ' THEN 0 ELSE 1 END) OVER upto - 1 AS token
  FROM marked
  WINDOW before AS (PARTITION BY path ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         upto AS (PARTITION BY path ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT path, CAST(sentence AS INTEGER) AS sentence, CAST(token AS INTEGER) AS token,
       CAST(begin AS INTEGER) AS begin, CAST(begin + length(piece) - 1 AS INTEGER) AS "end",
       piece AS result
FROM located WHERE NOT sp
"""


def correct_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections for unknown words from the frequent-word dictionary."""
    tokens = _tokens(spark, tables_dir)
    return an.correct_spelling(tokens, an.spelling_dictionary(tokens))


def _corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = _tokens(spark, tables_dir)
    corrections = an.correct_spelling(tokens, an.spelling_dictionary(tokens))
    return cut_lineage(an.apply_corrections(tokens, corrections))


def word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 100-dimensional vector for every corrected token (zeros when unknown)."""
    corrected = _corrected(spark, tables_dir)
    vectors = an.fit_word_vectors(corrected)
    return an.embed_tokens(corrected, vectors).select(
        "path", "token", "result", "corrected", "embedding"
    )


def similar_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every frequent word, the ten words used most like it."""
    weights = cut_lineage(sw.neighbour_weights(_tokens(spark, tables_dir)))
    return sw.similar_words(sw.factorized_vectors(weights))


def tag_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IOB entity tag of every token by longest name match."""
    tokens = _tokens(spark, tables_dir)
    matches = an.entity_matches(tokens, names(spark, tables_dir))
    return an.tag_tokens(tokens, matches).select("path", "token", "result", "tag")


def chunk_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity spans with offsets, label and sentence."""
    tokens = _tokens(spark, tables_dir)
    return an.chunks(an.entity_matches(tokens, names(spark, tables_dir)))


def entity_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity that the corpus names, with its mentions and documents."""
    spans = chunk_entities(spark, tables_dir).groupBy(F.col("result").alias("entity"), "label", "path")
    per_document = spans.agg(F.count("*").alias("n"))
    return per_document.groupBy("entity", "label").agg(
        F.sum("n").alias("mentions"), F.count("*").alias("documents")
    )


def find_unlisted_names(spark: SparkSession, tables_dir: str, hidden_step: int = 5) -> DataFrame:
    """Names in the corpus, found with a list from which every fifth name is missing.

    ``listed`` tells the names on the shortened list from those that were
    found by their looks. What was learned is saved and loaded again first.
    """
    numbered = global_row_number(names(spark, tables_dir), ["phrase"], "place")
    known = cut_lineage(numbered.where(F.col("place") % hidden_step != 0).select("phrase", "label"))
    tokens = _tokens(spark, tables_dir)
    folder = work_path(spark, "name-tagger")
    learn_names(tokens, known).save(folder)
    found = find_names(tokens, NameTagger.load(spark, folder))
    phrases = known.select(F.col("phrase").alias("result"), F.lit(True).alias("listed")).distinct()
    return found.join(phrases, "result", "left").select(
        "path", "begin", "end", "label", "result", F.coalesce("listed", F.lit(False)).alias("listed")
    )


@dataclass
class Learned:
    """What annotation learns from a corpus: ``word, freq``; ``word, vector``; and the name list."""

    dictionary: DataFrame
    vectors: DataFrame
    names: DataFrame

    def save(self, folder: str) -> None:
        """Write all three tables below a new folder."""
        for part in fields(self):
            getattr(self, part.name).write.parquet(f"{folder}/{part.name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Learned:
        return cls(*(spark.read.parquet(f"{folder}/{part.name}") for part in fields(cls)))


def learn_annotation(docs: DataFrame, name_list: DataFrame) -> Learned:
    """The dictionary and word vectors of the documents ``(path, text)``."""
    tokens = cut_lineage(an.tokenize(an.by_document(an.clean_documents(docs))))
    dictionary = cut_lineage(an.spelling_dictionary(tokens))
    corrected = an.apply_corrections(tokens, an.correct_spelling(tokens, dictionary))
    return Learned(dictionary, an.fit_word_vectors(corrected), name_list)


def run_annotation(
    docs: DataFrame, name_list: DataFrame | None = None, out_dir: str | None = None, learned: Learned | None = None
) -> dict:
    """Apply the stages in order over documents ``(path, text)``.

    The dictionary and word vectors come from the documents themselves, or from
    ``learned``, which nothing here changes. Returns every stage output by name.
    With ``out_dir``, the nested annotations (a row per sentence) are written to
    ``sentences`` below it and the tokens with their vectors to ``vectors``, as
    Parquet.
    """
    cleaned = an.by_document(an.clean_documents(docs))
    sentences = an.split_sentences(cleaned)
    tokens = cut_lineage(an.tokenize(cleaned))
    dictionary = learned.dictionary if learned else an.spelling_dictionary(tokens)
    corrections = cut_lineage(an.correct_spelling(tokens, dictionary))
    corrected = cut_lineage(an.apply_corrections(tokens, corrections))
    embedded = an.embed_tokens(corrected, learned.vectors if learned else an.fit_word_vectors(corrected))
    matches = cut_lineage(an.entity_matches(tokens, learned.names if learned else name_list))
    tagged = an.tag_tokens(tokens, matches)
    nested = an.nested_sentences(corrected, tagged)
    if out_dir:
        nested.write.parquet(f"{out_dir}/sentences")
        embedded.write.parquet(f"{out_dir}/vectors")
    return {
        "documents": cleaned, "sentences": sentences, "tokens": tokens,
        "corrections": corrections, "corrected": corrected, "embedded": embedded,
        "tagged": tagged, "chunks": an.chunks(matches), "nested": nested,
    }


def document_summary(stages: dict) -> DataFrame:
    """Per document: sentence, token and corrected-token counts and its entities."""
    counts = stages["corrected"].groupBy("path").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_if(F.col("corrected") != F.col("result")).alias("corrected"),
        (F.max("sentence") + 1).alias("sentences"),
    )
    entity = F.struct("begin", "end", "label", "result")
    spans = stages["chunks"].groupBy("path").agg(
        F.array_sort(F.collect_list(entity)).alias("entities")
    )
    empty = F.array().cast("array<struct<begin:int,end:int,label:string,result:string>>")
    return (
        stages["documents"].select("path")
        .join(counts, "path", "left")
        .join(spans, "path", "left")
        .select(
            "path",
            F.coalesce("sentences", F.lit(0)).cast("int").alias("sentences"),
            F.coalesce("tokens", F.lit(0)).cast("int").alias("tokens"),
            F.coalesce("corrected", F.lit(0)).cast("int").alias("corrected"),
            F.coalesce("entities", empty).alias("entities"),
        )
    )


def annotate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole annotation job; its per-document summary."""
    stages = run_annotation(
        documents(spark, tables_dir), names(spark, tables_dir), work_path(spark, "annotations")
    )
    return document_summary(stages)
