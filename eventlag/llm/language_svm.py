"""Language identification in two steps: family first, then languages within it.

Texts become frequencies of hashed byte pairs and triples over the whole text,
scaled to length one. Linear support vector machines, one against the rest,
choose the language family. Within a family, one machine for every two
languages separates close relatives; the language with the most support wins.

The machines are fitted on a bounded sample of labelled texts
(``SAMPLE_PER_LANGUAGE``) and are a few weight vectors, sent to every task.

Defined cases: a text that is null or has no letter gets ``und`` and score 0.
A label without a known family is a family of its own. With a single label,
every text with a letter gets it. Without labelled texts every text is
``und``. Repeated rows get one result each; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlag.llm.sampling import per_label_sample
from eventlag.llm.text_arrays import binary_column, slices, texts_to_bytes

#: Language families by ISO 639-1 code.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

FEATURES = 4096
SAMPLE_PER_LANGUAGE = 800
#: Bytes and texts that are counted at once. Each text has a row of counts, so many short ones take as much memory as a few long ones.
SLICE, SLICE_TEXTS = 1 << 17, 128
UNDETERMINED = "und"


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Unit vectors of hashed byte-pair and byte-triple frequencies, with A-Z lower-cased."""
    n = len(offsets) - 1
    lower = np.arange(256, dtype=np.uint32)
    lower[65:91] += 32
    b = lower[data]
    text = np.repeat(np.arange(n, dtype=np.int64) * FEATURES, np.diff(offsets))
    counts = np.zeros(n * FEATURES)
    code = b
    for k in (1, 2):
        if len(b) > k:
            code = code[:-1] * np.uint32(257) + b[k:]
            cell = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)
            same = text[:-k] == text[k:]
            counts += np.bincount((text[:-k] + cell)[same], minlength=n * FEATURES)
    counts = np.sqrt(counts.reshape(n, FEATURES).astype(np.float32))
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = texts_to_bytes(batch.column(1))
        for low, high in slices(offsets, SLICE, SLICE_TEXTS):
            x = features(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]).astype(np.float16)
            at = np.arange(high - low + 1) * FEATURES
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), binary_column(x.ravel(), at)], names=["label", "x"])


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, both classes weighted alike."""
    x = np.c_[x, np.ones(len(x), np.float32)]
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (4 + penalty)
    for step in range(steps):
        slack = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead - rate * (penalty * ahead - x.T @ (2 * share * y * slack))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


class LanguageModel(NamedTuple):
    """Labels by family, with family weights and weights for pairs of labels."""

    families: list[list[str]]
    family_weights: np.ndarray
    pairs: list[tuple[str, str]]
    pair_weights: np.ndarray


def fit_languages(labels: np.ndarray, x: np.ndarray) -> LanguageModel:
    names = sorted(set(labels))
    groups: dict[str, list[str]] = {}
    for name in names:
        groups.setdefault(FAMILY_OF.get(name.lower()[:2] if name[2:3] in ("", "-", "_") else "", name), []).append(name)
    families = list(groups.values())
    pairs = [p for family in families for p in combinations(family, 2)]
    by_family = [fit_svm(x, np.isin(labels, f)) for f in families] if len(families) > 1 else []
    by_pair = []
    for a, b in pairs:
        own = np.isin(labels, [a, b])
        by_pair.append(fit_svm(x[own], labels[own] == a))
    width = x.shape[1] + 1
    return LanguageModel(families, np.array(by_family).reshape(-1, width), pairs, np.array(by_pair).reshape(-1, width))


def predict(model: LanguageModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most likely label of each row and a confidence between 0 and 1."""
    x = np.c_[x, np.ones(len(x), np.float32)]
    n = len(x)
    label, score = np.full(n, UNDETERMINED, object), np.zeros(n)
    margins = 4 * x @ model.family_weights.T if len(model.families) > 1 else np.zeros((n, 1))
    chance = np.exp(margins - margins.max(1, keepdims=True))
    chance /= chance.sum(1, keepdims=True)
    duel = 1 / (1 + np.exp(-np.clip(4 * x @ model.pair_weights.T, -30, 30)))
    for k, names in enumerate(model.families):
        own = chance.argmax(1) == k
        support = np.zeros((own.sum(), len(names)))
        for p, (a, b) in enumerate(model.pairs):
            if a in names:
                support[:, names.index(a)] += duel[own, p]
                support[:, names.index(b)] += 1 - duel[own, p]
        best = support.argmax(1)
        label[own] = np.array(names, object)[best]
        within = support.max(1) / (len(names) - 1) if len(names) > 1 else 1.0
        score[own] = chance[own, k] * within
    return label, score


def _predictions(texts: pa.Array, model: LanguageModel) -> pa.Array:
    data, offsets = texts_to_bytes(texts)
    labels, scores = [np.zeros(0, object)], [np.zeros(0)]
    for low, high in slices(offsets, SLICE, SLICE_TEXTS):
        label, score = predict(model, features(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]))
        mute = np.array([not any(map(str.isalpha, t or "")) for t in texts.slice(low, high - low).to_pylist()])
        label[mute], score[mute] = UNDETERMINED, 0.0
        labels.append(label)
        scores.append(score)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(labels), pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])


def language_predictor(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> Callable[[Column], Column]:
    """Learn from labelled texts; the result maps a text column to a struct of ``lang_pred`` and ``score``."""
    known = labelled.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    sample = per_label_sample(known.where("label is not null and text is not null"), "label", "id", SAMPLE_PER_LANGUAGE)
    rows = sample.select("label", "text").mapInArrow(_feature_rows, "label string, x binary").toPandas()
    if rows.empty:
        model = LanguageModel([[UNDETERMINED]], np.zeros((0, FEATURES + 1)), [], np.zeros((0, FEATURES + 1)))
    else:
        names = rows["label"].to_numpy()
        x = np.frombuffer(b"".join(rows.pop("x")), np.float16).reshape(len(rows), -1).astype(np.float32)
        model = fit_languages(names, x)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def language(texts: pa.Array) -> pa.Array:
        return _predictions(texts, shared.value)

    return language


def identify_languages(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang"
) -> DataFrame:
    """Predict the language of every text with machines learned from ``labelled``.

    Returns one row per input row: ``doc_id, lang_pred, score`` (0 to 1).
    """
    language = language_predictor(labelled, id_col, text_col, label_col)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), language(F.col(text_col)).alias("language")).select("doc_id", "language.*")
