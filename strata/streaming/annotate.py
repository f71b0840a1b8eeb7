"""Annotate documents as they arrive, with what was learned and saved before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.ranking import global_row_number
from strata.plans.annotate import Learned, document_summary, documents, learn_annotation, names, run_annotation
from strata.session import cut_lineage, work_path
from strata.streaming import io

SUMMARY_SCHEMA = (
    "path string, sentences int, tokens int, corrected int, "
    "entities array<struct<begin:int,end:int,label:string,result:string>>"
)


def start_annotating(docs: DataFrame, learned_folder: str, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Annotate a stream of documents ``(path, text)`` with the tables saved in ``learned_folder``.

    Below ``out_dir``, ``summaries`` gets a row per document, ``vectors`` every
    token with its correction and vector, and ``sentences`` the nested
    annotations. A batch that is repeated after a failure replaces itself, so a
    restart neither skips nor repeats a document.
    """
    writers = {part: io.batch_writer(f"{out_dir}/{part}") for part in ("summaries", "vectors", "sentences")}

    def annotate(batch: DataFrame, number: int) -> None:
        stages = run_annotation(cut_lineage(batch), learned=Learned.load(batch.sparkSession, learned_folder))
        writers["summaries"](document_summary(stages), number)
        writers["vectors"](stages["embedded"], number)
        writers["sentences"](stages["nested"], number)

    return (
        docs.select("path", "text").writeStream.foreachBatch(annotate)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def annotated_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summaries of all documents annotated so far."""
    return io.all_batches(spark, f"{out_dir}/summaries", T.StructType.fromDDL(SUMMARY_SCHEMA)).drop(io.BATCH)


def known_and_new(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first half of the documents by path, rounded up, and the rest."""
    numbered = global_row_number(docs.select("path"), ["path"], "place", total="all")
    sides = cut_lineage(numbered.select("path", (F.col("place") <= F.ceil(F.col("all") / 2)).alias("known")))
    return tuple(docs.join(sides.where(side).select("path"), "path", "left_semi") for side in ("known", "not known"))


def annotate_new_documents(spark: SparkSession, tables_dir: str, arrivals: int = 2) -> DataFrame:
    """Learn from half of the corpus, then annotate the other half as it arrives."""
    base = work_path(spark, "annotate_new_documents")
    known, new = known_and_new(documents(spark, tables_dir))
    learn_annotation(known, names(spark, tables_dir)).save(f"{base}/learned")
    io.write_feed(new, f"{base}/feed", "path", arrivals)
    query = start_annotating(
        io.folder_stream(spark, f"{base}/feed", new.schema, max_files=1), f"{base}/learned", f"{base}/out",
        f"{base}/checkpoint", {"availableNow": True},
    )
    io.run_until_caught_up(query)
    return annotated_documents(spark, f"{base}/out")
