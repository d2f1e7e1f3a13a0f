"""One function per corpus job, from a folder of Parquet tables to the job's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlag.llm.byte_cnn import score_quality
from eventlag.llm.cap_join import near_duplicate_vectors
from eventlag.llm.curve_packing import pack_along_curve
from eventlag.llm.decontaminate import contaminated_documents
from eventlag.llm.kneser_ney import score_toxicity
from eventlag.llm.language_svm import identify_languages
from eventlag.llm.license_scan import scan_licenses
from eventlag.llm.line_dedup import drop_common_lines
from eventlag.llm.minhash_dedup import near_duplicates
from eventlag.llm.repeated_text import remove_repeated_text
from eventlag.llm.token_alignment import align_tokens, vocabulary_files


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, which its id alone decides."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    return identify_languages(docs, docs.where(~in_fold(4, 2) & F.col("doc_id").isNotNull())).select(
        "doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"), cosine=0.95)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, whole or rearranged."""
    return contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of them."""
    labels = _table(spark, data_dir, "labels").where(~in_fold(5, 0))
    return score_toxicity(_table(spark, data_dir, "documents"), labels).select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=4).drop("text_hash")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of 1024-token sequences, with a checksum of each piece's ids."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_along_curve(_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names by a fixed phrase, and those whose notices it carries."""
    named, places = F.col("phrases.label"), F.col("phrases.first_word")
    return scan_licenses(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("spans.label"))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))).alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    labels = _table(spark, data_dir, "labels").where(~in_fold(3, 1))
    return score_quality(_table(spark, data_dir, "documents"), labels).select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 50 bytes that earlier documents have."""
    return remove_repeated_text(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without lines that five documents or more have."""
    return drop_common_lines(_table(spark, data_dir, "documents"), min_chars=40, min_docs=5).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary match in every document."""
    return align_tokens(_table(spark, data_dir, "documents"), *vocabulary_files(tokenizer_dir))
