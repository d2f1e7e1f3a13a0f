"""Toxicity scores from class-conditional Kneser-Ney language models.

There is one model for toxic and one for ordinary documents. A model gives the
probability of each letter after the ``ORDER - 1`` before it, across words as
well: its discounted count there, plus the discounted mass shared out by the
model of one letter less. Shorter sequences are counted by how many different
letters they follow (continuation counts), not by how often they occur.

Every letter of a text counts in both models. A document's evidence is its mean
log-likelihood a letter in the toxic model less that in the ordinary one. A
logistic curve, fitted on labelled documents held out from the counts, turns
the evidence into a probability; the longer a text, the surer its evidence.

Letters are UTF-8 bytes with A-Z lower-cased; whatever stands between words
counts as one space. Words share their letter sequences, so the models also know
words that no labelled text has, and their size follows the number of different
sequences of ``ORDER`` letters, which hardly grows with the corpus. Counts cover
every labelled text and are exact.

Defined cases: null, empty and wordless texts have no evidence; their score is
the share of toxic documents. Rows without an id are scored too. Labels that are
null, or whose document is missing, are ignored. Without any label every score
is 0.5. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.storage import stored
from eventlag.llm.text_arrays import ALPHANUMERIC, slices, texts_to_bytes

#: Letters in the longest sequences that are counted.
ORDER = 4
#: Different sequences that a task gathers before it passes their counts on.
BUFFER = 1 << 20
#: Steps in which evidence, and evidence weighted by length, are binned for the fit of the curve.
BIN, WEIGHTED_BIN = 0.005, 0.25
#: One labelled document in so many fits the curve instead of the counts.
FIT_SHARE = 8
SPACE = 32

COUNTS = "sequence long, ordinary long, toxic long"
LIKELIHOODS = "doc_id long, letters long, ordinary double, toxic double"


def _folded() -> np.ndarray:
    """Each byte's letter: A-Z lower-cased, and a space for all that isn't part of words."""
    letter = np.where(ALPHANUMERIC, np.arange(256), SPACE).astype(np.uint32)
    letter[65:91] += 32
    return letter


FOLDED = _folded()


def letter_sequences(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The last ``ORDER`` letters up to each letter of some texts, and each text's first letter, a range of texts at a time."""
    data, offsets = texts_to_bytes(texts)
    for low, high in slices(offsets):
        letters, at = FOLDED[data[offsets[low] : offsets[high]]], offsets[low : high + 1] - offsets[low]
        space = letters == SPACE
        # A text begins as if after a space.
        after_space = np.r_[True, space]
        after_space[at] = True
        use = ~(space & after_space[:-1])
        first = np.r_[0, np.cumsum(use)][at]
        place = np.arange(first[-1]) + (ORDER - 1) * np.repeat(np.arange(1, high - low + 1), np.diff(first))
        padded = np.full(first[-1] + (ORDER - 1) * (high - low), SPACE, np.uint32)
        padded[place] = letters[use]
        sequences = padded[place]
        for k in range(1, ORDER):
            sequences |= padded[place - k] << np.uint32(8 * k)
        yield low, high, sequences, first


def _summed(parts: list[np.ndarray]) -> np.ndarray:
    """Rows of sequence and counts, added up for each sequence."""
    rows = np.concatenate(parts, axis=1)
    rows = rows[:, np.argsort(rows[0], kind="stable")]
    starts = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]][: rows.shape[1]])
    return np.vstack([rows[0, starts], np.add.reduceat(rows[1:], starts, axis=1)]) if len(starts) else rows


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter sequences per class, summed within a task before the shuffle."""
    total = np.zeros((3, 0), np.int64)

    def batch_of(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["sequence", "ordinary", "toxic"])

    for batch in batches:
        label = batch.column(0).to_numpy()
        for low, high, sequences, first in letter_sequences(batch.column(1)):
            toxic = np.repeat(label[low:high] == 1, np.diff(first))
            parts = [total]
            for k, own in enumerate((sequences[~toxic], sequences[toxic]), 1):
                found, count = np.unique(own, return_counts=True)
                parts.append(np.zeros((3, len(found)), np.int64))
                parts[-1][0], parts[-1][k] = found, count
            total = _summed(parts)
            if total.shape[1] > BUFFER:
                yield batch_of(total)
                total = total[:, :0]
    yield batch_of(total)


class Level(NamedTuple):
    """What both models know of sequences of one length; rows of the arrays are ordinary and toxic."""

    sequences: np.ndarray
    #: Log-probability of a sequence's last letter after the others.
    log_probability: np.ndarray
    #: Sequences without their last letter, and the log of the mass they leave to shorter ones.
    contexts: np.ndarray
    log_left: np.ndarray


def fit_models(sequences: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Both models, from the sorted longest sequences and their counts in either class."""
    known = [(sequences.astype(np.uint32), counts)]
    for size in range(ORDER - 1, 0, -1):
        longer, count = known[-1]
        shorter, at = np.unique(longer & np.uint32((1 << 8 * size) - 1), return_inverse=True)
        known.append((shorter, np.stack([np.bincount(at, c > 0, len(shorter)) for c in count])))
    levels: list[Level] = []
    for size, (own, count) in enumerate(reversed(known), 1):
        contexts, at = np.unique(own >> np.uint32(8), return_inverse=True)
        below = np.full(count.shape, 1 / 256)
        if levels:
            below = np.exp(levels[-1].log_probability[:, np.searchsorted(levels[-1].sequences, own & np.uint32((1 << 8 * (size - 1)) - 1))])
        probability, left = np.empty(count.shape), np.empty((2, len(contexts)))
        for k, c in enumerate(count):
            once, twice = np.count_nonzero(c == 1), np.count_nonzero(c == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total, kinds = np.bincount(at, c, len(contexts)), np.bincount(at, c > 0, len(contexts))
            left[k] = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            probability[k] = np.maximum(c - discount, 0) / np.maximum(total, 1)[at] + left[k, at] * below[k]
        levels.append(Level(own, np.log(probability), contexts, np.log(left)))
    return levels


def _find(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where values stand among sorted known ones, and which of them do."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def log_probabilities(levels: list[Level], sequences: np.ndarray) -> np.ndarray:
    """Log-probability of the last letter of each sequence in the ordinary and the toxic model."""
    out, rest = np.zeros((2, len(sequences))), np.arange(len(sequences))
    for size in range(ORDER, 0, -1):
        level, own = levels[size - 1], sequences[rest] & np.uint32((1 << 8 * size) - 1)
        at, known = _find(level.sequences, own)
        out[:, rest[known]] += level.log_probability[:, at[known]]
        rest, own = rest[~known], own[~known]
        at, known = _find(level.contexts, own >> np.uint32(8))
        out[:, rest[known]] += level.log_left[:, at[known]]
    out[:, rest] -= np.log(256)
    return out


def _likelihoods(batches: Iterator[pa.RecordBatch], levels: list[Level]) -> Iterator[pa.RecordBatch]:
    """Letters of each text and their mean log-probability in both models."""
    for batch in batches:
        for low, high, sequences, first in letter_sequences(batch.column(1)):
            letters = np.diff(first)
            text = np.repeat(np.arange(high - low), letters)
            means = [np.bincount(text, p, high - low) / np.maximum(letters, 1) for p in log_probabilities(levels, sequences)]
            columns = [batch.column(0).slice(low, high - low), *map(pa.array, (letters, *means))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "letters", "ordinary", "toxic"])


def _curve(levels: np.ndarray, label: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Slopes and intercept of a logistic curve, by Newton steps on weighted bins."""
    scale = np.r_[np.sqrt(np.average(levels**2, axis=0, weights=count)) + 1e-9, 1] if len(levels) else np.ones(3)
    x = np.c_[levels, np.ones(len(levels))] / scale
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (count * (label - p)) - 1e-2 * beta
        step = np.linalg.solve((x * (count * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(beta)), slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return beta / scale


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """Score every document with models learned from ``labels`` (id and 0 or 1).

    Returns one row per input row: ``doc_id, evidence, score`` (0 to 1).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    for_fit = F.pmod(F.xxhash64("id"), F.lit(FIT_SHARE)) == 0

    counts = (
        texts.where("id is not null")
        # Labels grow with the documents: a plain shuffle join at every size, never a broadcast.
        .join(known.where(~for_fit).hint("merge"), "id").select("label", "text")
        .mapInArrow(_counts, COUNTS)
        .groupBy("sequence")
        .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .toArrow()
        .sort_by("sequence")
    )
    levels = fit_models(counts["sequence"].to_numpy(), np.stack([counts[c].to_numpy() for c in ("ordinary", "toxic")]))
    models = docs.sparkSession.sparkContext.broadcast(levels)
    read = stored(texts.mapInArrow(lambda b: _likelihoods(b, models.value), LIKELIHOODS), "likelihoods")
    scored = read.withColumn("evidence", F.col("toxic") - F.col("ordinary"))
    weighted = F.col("evidence") * F.sqrt("letters")
    bins = (
        scored.join(known.where(for_fit).withColumnRenamed("id", "doc_id").hint("merge"), "doc_id")
        .groupBy(F.round(F.col("evidence") / BIN).alias("bin"), F.round(weighted / WEIGHTED_BIN).alias("weighted"), "label")
        .count()
        .toPandas()
    )
    label, count = bins["label"].to_numpy(float), bins["count"].to_numpy(float)
    slope, by_length, intercept = map(float, _curve(bins[["bin", "weighted"]].to_numpy(float) * [BIN, WEIGHTED_BIN], label, count))
    share = float((label @ count + 0.5) / (count.sum() + 1))
    score = 1 / (1 + F.exp(-(F.col("evidence") * slope + weighted * by_length + intercept)))
    return scored.select("doc_id", "evidence", F.when(F.col("letters") == 0, share).otherwise(score).alias("score"))
