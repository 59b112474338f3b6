"""The corpus operators applied to the landed tables.

Each job takes ``(spark, source_dir)`` and returns the operator's result over
the whole table.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaflow.llm import (decontamination, exact_dedup, fill_in_middle, language, packing, personal_data,
                           repeated_passages, sharding, simhash, token_counts, vector_codes, warc)
from climaflow.llm.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages to a web archive, repeated payloads once, and lists the records read back."""
    path = warc.archive_folder(spark)
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive = warc.write_archive(read_table(spark, source_dir, "pages"), path, now)
    return warc.read_archive(spark, path, archive).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a text of the benchmark or a close rewording, with the text's id."""
    return decontamination.find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def token_lengths(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``tokens``: words, numbers and single signs of the text."""
    return docs.select("doc_id", F.regexp_count("text", F.lit(TOKEN)).alias("tokens"))


def length_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training batches with little padding."""
    return packing.pack(token_lengths(read_table(spark, source_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"), size=3, radius=3)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of personal data in every document, with a digest of those that strict formats give."""
    found = personal_data.find_personal_data(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def equal_text_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of equal texts; the newest (largest) id stays."""
    return exact_dedup.equal_texts(read_table(spark, source_dir, "documents"), keep="largest")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents, by a hash of the id, that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def language_model(docs: DataFrame) -> language.LanguageModel:
    return language.train(docs.where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, source_dir, "documents")
    return language.identify(docs.select("doc_id", "text"), language_model(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document.

    ``vocabulary`` is the path of a SentencePiece model; by default the one
    named VOCABULARY in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), token_counts.read_pieces(path))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 16 shards with nearly equal bytes."""
    placed = sharding.shard(read_table(spark, source_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 16-byte code for every vector, its error, and a digest of the codebooks."""
    points = vector_codes.whole_vectors(read_table(spark, source_dir, "embeddings"))
    books = vector_codes.train(points)
    codes = vector_codes.with_group_error(vector_codes.encode(points, books))
    return codes.select("vec_id", vector_codes.code_text(F.col("code")).alias("code"), "error", "label_error",
                        F.lit(books.digest()).alias("codebooks_sha256"))


def fill_in_middle_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the new and the restored text."""
    made = fill_in_middle.fill_in_middle(read_table(spark, source_dir, "documents"))
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document, those removed because an earlier passage has them, and a digest of the rest."""
    cleaned = repeated_passages.drop_repeated_passages(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
