"""Turns raw documents into training batches, one stage after the other.

Each stage takes ``(spark, docs, source_dir)``, works on all documents that the
stage before kept, and returns those it keeps with all their columns; the last
returns the place of each document in the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaflow.llm import decontamination, exact_dedup, jobs, language, packing, simhash
from climaflow.llm.tables import read_table, stored, with_row_number


ROW = "_row"  # tells rows apart, also where ids repeat or are NULL


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose number is in ``dropped`` as ``doc_id``."""
    gone = stored(dropped.select(F.col("doc_id").alias(ROW)).distinct(), "dropped-documents")
    return rows.join(gone, ROW, "left_anti").drop(ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents without any letter, to which no language can be given.

    Without labels to learn languages from, all documents with a letter stay.
    """
    model = jobs.language_model(docs)
    if not model.languages:
        return docs.where(language.has_letter(F.col("text")))
    judged = language.identify(docs, model)
    return judged.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document for each different text."""
    return exact_dedup.drop_equal_texts(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the smallest id of each group of near-duplicates."""
    rows = with_row_number(docs, ROW)
    groups = simhash.near_duplicates(rows, size=3, radius=3, id_column=ROW)
    return _without(rows, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold a text of the benchmark or a close rewording."""
    rows = with_row_number(docs, ROW)
    texts = rows.select(F.col(ROW).alias("doc_id"), "text")
    return _without(rows, decontamination.find_leaks(texts, read_table(spark, source_dir, "benchmark")))


def batch_by_length(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places all documents in training batches with little padding."""
    return packing.pack(jobs.token_lengths(docs))


STAGES = [
    ("language", keep_known_languages),
    ("exact-dedup", drop_equal_texts),
    ("near-dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", batch_by_length),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is stored before the next reads it."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
