"""The corpus pipeline, stage by stage, on a few documents with known faults."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from test_models import text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, spans string, score int, text_hash string"


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    clean = {k: text(rng, lang, 80) for k, lang in enumerate(["en", "de", "fr", "es"] * 6)}
    item = text(rng, "en", 30)
    passage = text(rng, "en", 25)
    changed = clean[0].split()
    changed[40] = "other"
    docs = {
        **clean, 100: None, 101: "", 102: "123 456 !!", 103: clean[1], 104: " ".join(changed),
        105: text(rng, "en", 60) + " " + item, 106: text(rng, "en", 60) + " " + passage, 107: text(rng, "en", 60) + " é" + passage,
    }
    langs = ["en", "de", "fr", "es"] * 6
    rows = [(k, t, langs[k] if k < 24 else None, None, len(t or ""), "x", 1, None) for k, t in docs.items()]
    rows += [rows[5], (None, text(rng, "en", 50), None, None, 9, "x", 1, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, seen = kept.columns, []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == columns
        kept.write.parquet(str(tmp_path / f"stage{k}"))
        kept = spark.read.parquet(str(tmp_path / f"stage{k}"))
        seen.append(sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None))
        assert kept.where("doc_id is null").count() == 1
    everything = [*clean, 103, 104, 105, 106, 107]
    assert seen[0] == sorted([*everything, 5])
    assert seen[1] == seen[2] == [*clean, 105, 106, 107]
    assert seen[3] == [*clean, 106, 107]
    left = {r["doc_id"]: r for r in kept.collect()}
    assert all(left[k]["text"] == clean[k] for k in clean)
    assert left[106]["text"] == docs[106]
    assert passage not in left[107]["text"] and docs[107].startswith(left[107]["text"][:100])
    assert left[107]["n_chars"] == len(left[107]["text"])
    packed = corpus_pipeline.STAGES[4][1](spark, kept, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {*seen[3], None}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_a_copy_does_not_take_other_texts_with_its_id(spark):
    rng = random.Random(11)
    first, other = text(rng), text(rng)
    docs = spark.createDataFrame([(1, first, "a"), (2, first, "b"), (2, other, "c")], "doc_id long, text string, text_hash string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(1, first), (2, other)]


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(12)
    passage = text(rng, "en", 25)
    docs = spark.createDataFrame([(k, f"{text(rng)} {passage}", 0) for k in range(3)], "doc_id long, text string, n_chars long")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    # Each further step would keep another Python worker and send it all these texts.
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython [_cut(") == 1
    assert [passage in r["text"] for r in cut.orderBy("doc_id").collect()] == [True, False, False]
