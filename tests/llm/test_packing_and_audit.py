"""Packed sequences give the documents back; the audit finds exactly what differs."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlag.llm.curve_packing import hilbert_index, pack_along_curve
from eventlag.llm.warc_audit import audit, record_index


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = np.argsort(hilbert_index(points, 3))
    assert sorted(hilbert_index(points, 3)) == list(range(512))
    assert (np.abs(np.diff(points[order], axis=0)).sum(1) == 1).all()


def test_packed_documents_come_back_whole(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = ["", None, "a", "Ünï cödé — “quotes”", "日本語 text", "end <|endoftext|> here", "it's  two   spaces\n\n", "word " * 3000] + ["copy"] * 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_along_curve(docs, vocabulary).collect()
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["tokens"], "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    for sequence in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], len(r["tokens"]) // 4) for r in rows if r["sequence_id"] == sequence)
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)]).tolist()[:-1]
        assert sum(n for _, n in own) <= 1024
    assert pack_along_curve(docs.limit(0), vocabulary).count() == 0


def test_audit_finds_changed_missing_and_extra_records(spark):
    pages = spark.createDataFrame([(k, f"http://a/{k}", "<p>" + "x" * (k * 37 % 5000)) for k in range(500)] + [(900, None, None)],
                                  "page_id long, url string, html string")
    index = record_index(pages).cache()
    assert audit(index, index).count() == 0
    places = {r["record_id"]: (r["archive"], r["offset"]) for r in index.collect()}
    damaged = index.where("record_id <> 7").withColumn("digest", F.when(F.col("record_id") == 300, F.lit(b"rot")).otherwise(F.col("digest")))
    original = index.where("record_id <> 411")
    got = {(r["archive"], r["offset"]): r["status"] for r in audit(original, damaged).collect()}
    assert got == {places[7]: "missing", places[300]: "changed", places[411]: "extra"}
    assert audit(index.limit(0), index.limit(0)).count() == 0
