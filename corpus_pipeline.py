"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns what
it keeps, in the same columns; the last returns token sequences. Stages are
written as Parquet, so a failure costs the current stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlag.llm.curve_packing import pack_along_curve
from eventlag.llm.decontaminate import contaminated_documents
from eventlag.llm.language_svm import language_predictor
from eventlag.llm.minhash_dedup import near_duplicates
from eventlag.llm.repeated_text import repeated_spans, split_by_spans, without_spans
from eventlag.llm.storage import stored

#: Least confidence at which a text counts as written in a known language.
LANGUAGE_CONFIDENCE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the labels know; texts without letters or of no likely language go."""
    language = language_predictor(docs)
    return docs.where(language(F.col("text"))["score"] >= LANGUAGE_CONFIDENCE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, similarity of 0.8 and more)."""
    dropped = near_duplicates(docs, width=5, percent=80).where("not kept").select("doc_id", "text_hash")
    # An id may have several texts, of which only some are copies.
    same = (docs["doc_id"] == dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"])
    return docs.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones have; those with nothing left go."""
    found, others = split_by_spans(docs, repeated_spans(docs))
    # A cut may fall within a character, whose remaining bytes go too.
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(_text(F.col("_cut.kept")))
    cut = found.withColumn("_cut", without_spans("text", "_repeated")).withColumn("text", text).where("_repeated is null or trim(text) <> ''")
    cut = cut.withColumn("n_chars", F.when(F.col("_repeated").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return cut.select(docs.columns).unionByName(others)


def _text(kept: Column) -> Column:
    return F.replace(F.make_valid_utf8(kept.cast("string")), F.lit("�"), F.lit(""))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = stored(contaminated_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1024 ids, with similar documents side by side."""
    return pack_along_curve(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
