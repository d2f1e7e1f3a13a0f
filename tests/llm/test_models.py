"""Learned scores on held-out texts, and their answers for odd ones."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlag.llm import byte_cnn
from eventlag.llm.byte_cnn import ByteNetwork, chunks_of, score_quality
from eventlag.llm.kneser_ney import FIT_SHARE, ORDER, score_toxicity
from eventlag.llm.language_svm import FEATURES, _predictions, fit_languages, fit_svm, identify_languages

SYLLABLES = {"en": "the ing tion er and ou", "de": "der ung sch ein ach ß", "fr": "le eau oi é ment è", "es": "el ción ñ os ar ll"}


def text(rng, lang="en", words=60):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(k, text(rng, lang), lang) for k, lang in enumerate(["en", "de", "fr", "es"] * 40)]
    odd = [(900, None, None), (901, "", None), (902, "12 !? 3", None), (None, rows[0][1], None), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = identify_languages(docs, docs.where("doc_id < 80")).collect()
    want = {k: lang for k, _, lang in rows} | {900: "und", 901: "und", 902: "und", None: "en"}
    assert len(got) == len(rows) + len(odd)
    assert all(r["lang_pred"] == want[r["doc_id"]] and 0 <= r["score"] <= 1 for r in got)


def test_languages_of_many_short_texts_take_little_memory():
    model = fit_languages(np.array(["de", "en"]), np.eye(2, FEATURES, dtype=np.float32))
    texts = pa.array(["the thing", "der"] * 10_000)
    tracemalloc.start()
    try:
        got = _predictions(texts, model)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(got) == len(texts) and got[:2].to_pylist() == got[-2:].to_pylist()
    assert peak < 40e6


def test_fitting_a_machine_copies_its_sample_once():
    x = np.random.default_rng(6).random((2000, 1000), np.float32)
    tracemalloc.start()
    try:
        fit_svm(x, np.arange(len(x)) % 2 == 0, steps=3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 1.5 * x.nbytes


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert identify_languages(docs, spark.createDataFrame([], "doc_id long, text string, lang string")).first()["lang_pred"] == "und"


def test_toxic_texts_score_higher(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for k in range(400):
        words = text(rng).split()
        if k % 4 == 0:  # mild insults, made up for the test
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["nincompoop", "dunderhead"])
        rows.append((k, " ".join(words), "x"))
        labels.append((k, int(k % 4 == 0), None))
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", "x")], "doc_id long, text string, score string")
    known = spark.createDataFrame([*labels[:300], (5000, 1, None), (7, None, None)], "doc_id long, toxic int, text string")
    got = {r["doc_id"]: r["score"] for r in score_toxicity(docs, known).collect()}
    assert all((got[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400))
    assert got[900] == got[901] < 0.5


def test_words_keep_their_own_counts_in_a_large_vocabulary(spark):
    # Made-up words: each ordinary text has 6000 of its own, far more in all than any fixed table has room for.
    rows = [(k, " ".join(f"w{k}x{i}" for i in range(6000))) for k in range(700)]
    rows += [(k, "nincompoop " + " ".join(f"w{k % 700}x{i}" for i in range(9))) for k in range(1000, 1100)]
    unseen = [(k, " ".join(f"v{k}x{i}" for i in range(3000))) for k in range(2000, 2020)]
    docs = spark.createDataFrame([*rows, *unseen, (3000, "nincompoop"), (3000, "nincompoop")], "doc_id long, text string").repartition(8)
    known = spark.createDataFrame([(k, int(k >= 1000)) for k, _ in rows], "doc_id long, toxic int")
    got = [(r["doc_id"], r["score"]) for r in score_toxicity(docs, known).where("doc_id >= 2000").collect()]
    assert len(got) == 22
    assert all(s < 0.05 for k, s in got if k < 3000)
    assert len({s for k, s in got if k == 3000}) == 1 and max(s for _, s in got) > 0.95


def plain_log_probability(texts: list[str], read: str) -> float:
    """Mean log-probability of a text's letters in a Kneser-Ney model of others, one letter at a time."""

    def sequences(text: str) -> list[str]:
        padded = " " * (ORDER - 1) + re.sub("[^a-z]+", " ", text.lower()).lstrip()
        return [padded[k : k + ORDER] for k in range(len(padded) - ORDER + 1)]

    counts = [Counter(s for t in texts for s in sequences(t))]
    for _ in range(ORDER - 1):
        counts.append(Counter(s[1:] for s in counts[-1]))

    def probability(s: str) -> float:
        if not s:
            return 1 / 256
        own = counts[ORDER - len(s)]
        once, twice = (sum(c == n for c in own.values()) for n in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        after = [c for o, c in own.items() if o[:-1] == s[:-1]]
        if not after:
            return probability(s[1:])
        return (max(own[s] - discount, 0) + discount * len(after) * probability(s[1:])) / sum(after)

    return float(np.mean([np.log(probability(s)) for s in sequences(read)]))


def test_toxicity_compares_both_whole_likelihoods(spark):
    rng = random.Random(5)
    # Made-up texts: the toxic ones are written with the same words, in which another order is usual.
    rows = [(k, " ".join(["you are so", "so are you"][k % 2] for _ in range(3)) + ", " + text(rng, words=4)) for k in range(60)]
    unseen = [(100, "So ARE -- you!"), (101, "you are so"), (102, "xylophone quiz"), (103, rows[0][1])]
    docs = spark.createDataFrame([*rows, *unseen], "doc_id long, text string")
    known = spark.createDataFrame([(k, k % 2) for k, _ in rows], "doc_id long, toxic int")
    fit = {r[0] for r in known.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIT_SHARE)) == 0).collect()}
    ordinary, toxic = ([t for k, t in rows if k % 2 == c and k not in fit] for c in (0, 1))
    got = {r["doc_id"]: r["evidence"] for r in score_toxicity(docs, known).where("doc_id >= 100").collect()}
    want = {k: plain_log_probability(toxic, t) - plain_log_probability(ordinary, t) for k, t in unseen}
    assert got == pytest.approx(want, abs=1e-9)
    assert got[101] < 0 < got[100]


def test_junk_scores_lower(spark):
    rng = random.Random(3)
    rows = [(k, text(rng) if k % 2 else text(rng).replace(" ", "!!! ").upper()) for k in range(240)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame([(k, k % 2) for k in range(160)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in score_quality(docs, known).collect()}
    assert sum((got[k] >= 0.5) == bool(k % 2) for k in range(160, 240)) >= 78
    assert got[900] == got[901]


def plain_probability(network, raw: bytes) -> float:
    """The network's answer for one text, one filter position at a time."""
    size = byte_cnn.CHUNK_BYTES
    while size < len(raw):
        size += byte_cnn.STEP_BYTES
    raw = raw.ljust(size)
    tops = []
    for begin in range(0, size - byte_cnn.CHUNK_BYTES + 1, byte_cnn.STEP_BYTES):
        at = range(begin, begin + byte_cnn.CHUNK_BYTES - byte_cnn.WIDTH + 1, byte_cnn.STRIDE)
        seen = [np.concatenate([network.bytes[b] for b in raw[k : k + byte_cnn.WIDTH]]) @ network.filters for k in at]
        tops.append(np.maximum(np.max(seen, axis=0) + network.offset, 0))
    level = np.r_[np.max(tops, axis=0), np.mean(tops, axis=0)] @ network.output + network.bias[0]
    return float(1 / (1 + np.exp(-level)))


def test_quality_network_equals_a_plain_version_and_covers_whole_texts(monkeypatch):
    rng = random.Random(4)
    texts = [text(rng, words=n).encode() for n in (0, 1, 40, 90, 700)]
    network = ByteNetwork()
    network.output[:] = np.linspace(-0.2, 0.2, len(network.output))
    offsets = np.r_[0, np.cumsum([len(t) for t in texts])]
    got = network.score(np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert got == pytest.approx([plain_probability(network, t) for t in texts], abs=1e-4)

    documents, labels = [chunks_of(t) for t in texts], np.array([0, 1, 0, 1, 1], np.float32)
    assert [len(d) for d in documents][-1] > 24
    whole = network._gradients(documents, labels)
    monkeypatch.setattr(byte_cnn, "SLICE", 5)
    for a, b in zip(whole, network._gradients(documents, labels), strict=True):
        assert a == pytest.approx(b, abs=1e-5)
    # The output weights' gradient is the slope of the loss, over all chunks of the long text too.
    def loss() -> float:
        p = np.array([plain_probability(network, t) for t in texts])
        return float(-np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    k = int(np.argmax(np.abs(whole[3])))
    before = loss()
    network.output[k] += 1e-2
    assert (loss() - before) / 1e-2 == pytest.approx(whole[3][k], rel=0.05, abs=1e-3)


@pytest.mark.parametrize(("score", "label"), [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_scores_without_labels_or_documents(spark, score, label):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], f"doc_id long, {label} int")
    assert score(docs, none).first()["score"] == pytest.approx(0.5)
    assert score(docs.limit(0), none).count() == 0
