"""Quality scores from a small convolutional network over raw bytes.

Each byte has a learned vector. Learned filters look at ``WIDTH`` bytes at a
time, every ``STRIDE`` bytes, over the whole text. Responses are max-pooled
within overlapping chunks; a document's features are the maximum and the mean
of its chunks, so both a short telling passage and the text's general form
count. A logistic output combines them into one probability.

The network is fitted with plain numpy on a sample of labelled documents,
bounded by their number only (about ``SAMPLE_PER_LABEL`` of each label).
Fitting and scoring both cover every byte of a text, ``SLICE`` chunks at a
time, so that a very long text takes no more scratch memory than a short one.

Defined cases: null and empty texts are scored as a single blank. Labels that
are null, or whose document is missing, are ignored. Without labels every
score is 0.5, and with one label only every text leans to it. Repeated rows
get one result each; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.sampling import per_label_sample
from eventlag.llm.text_arrays import slices, texts_to_bytes

WIDTH, STRIDE, DIM, FILTERS = 8, 4, 8, 24
#: Filter positions per chunk, and from one chunk to the next (they overlap by half).
CHUNK, STEP = 64, 32
SAMPLE_PER_LABEL = 1200
#: Chunks whose filter responses are held at a time.
SLICE = 2048
EPOCHS, BATCH, RATE = 12, 48, 0.01
#: Bytes of one chunk, and from one chunk to the next.
CHUNK_BYTES, STEP_BYTES = (CHUNK - 1) * STRIDE + WIDTH, STEP * STRIDE


def padded_size(n_bytes: np.ndarray) -> np.ndarray:
    """Bytes of whole chunks that cover texts of some sizes."""
    return CHUNK_BYTES + -(-np.maximum(n_bytes - CHUNK_BYTES, 0) // STEP_BYTES) * STEP_BYTES


def chunks_of(text: bytes) -> np.ndarray:
    """All chunks of a text as rows of bytes, the last one filled up with blanks."""
    padded = np.frombuffer(text.ljust(int(padded_size(np.int64(len(text)))), b" "), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[::STEP_BYTES]


def _windows(vectors: np.ndarray) -> np.ndarray:
    """Filter inputs: overlapping runs of ``WIDTH`` byte vectors, flattened."""
    runs = np.lib.stride_tricks.sliding_window_view(vectors, WIDTH * DIM, axis=-1)
    return runs[..., :: STRIDE * DIM, :]


class ByteNetwork:
    """Parameters, fitted by Adam on the cross-entropy of one document at a time."""

    def __init__(self) -> None:
        random = np.random.default_rng(5)
        self.bytes = random.standard_normal((256, DIM)).astype(np.float32) * 0.5
        self.filters = random.standard_normal((WIDTH * DIM, FILTERS)).astype(np.float32) / np.sqrt(WIDTH * DIM) * 2
        self.offset = np.zeros(FILTERS, np.float32)
        self.output = np.zeros(2 * FILTERS, np.float32)
        self.bias = np.zeros(1, np.float32)

    def _parameters(self) -> list[np.ndarray]:
        return [self.bytes, self.filters, self.offset, self.output, self.bias]

    def fit(self, documents: list[np.ndarray], labels: np.ndarray) -> ByteNetwork:
        """``documents`` holds each text's chunks as rows of bytes."""
        random = np.random.default_rng(6)
        first, second = ([np.zeros_like(p) for p in self._parameters()] for _ in range(2))
        step = 0
        for _ in range(EPOCHS):
            order = random.permutation(len(documents))
            for low in range(0, len(order), BATCH):
                step += 1
                own = order[low : low + BATCH]
                for p, g, m, v in zip(
                    self._parameters(), self._gradients([documents[i] for i in own], labels[own]), first, second, strict=True
                ):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradients(self, documents: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        data = np.concatenate(documents)
        start = np.r_[0, np.cumsum([len(d) for d in documents])]
        parts = [slice(low, low + SLICE) for low in range(0, len(data), SLICE)]
        where, top = np.empty((len(data), FILTERS), np.int64), np.empty((len(data), FILTERS), np.float32)
        for part in parts:
            response = _windows(self.bytes[data[part]].reshape(len(data[part]), -1)) @ self.filters + self.offset
            where[part], top[part] = response.argmax(1), np.maximum(response.max(1), 0)
        best, mean = np.maximum.reduceat(top, start[:-1]), np.add.reduceat(top, start[:-1]) / np.diff(start)[:, None]
        p = 1 / (1 + np.exp(-np.clip(np.c_[best, mean] @ self.output + self.bias, -30, 30)))
        miss = ((p - labels) / len(labels)).astype(np.float32)
        doc = np.repeat(np.arange(len(documents)), np.diff(start))
        to_top = miss[doc, None] * (
            self.output[:FILTERS] * (top == best[doc]) + self.output[FILTERS:] / np.diff(start)[doc, None].astype(np.float32)
        )
        to_top *= top > 0
        to_filters, to_bytes = np.zeros_like(self.filters), np.zeros_like(self.bytes)
        for part in parts:
            # Only the strongest position of each filter and chunk passes the error back.
            positions = where[part, :, None] * STRIDE + np.arange(WIDTH)
            codes = np.take_along_axis(data[part, None, :], positions, 2)
            used = self.bytes[codes].reshape(*codes.shape[:2], WIDTH * DIM)
            to_filters += np.einsum("cf,cfi->if", to_top[part], used)
            back = to_top[part, :, None, None] * self.filters.T.reshape(1, FILTERS, WIDTH, DIM)
            for d in range(DIM):
                to_bytes[:, d] += np.bincount(codes.ravel(), back[..., d].ravel(), minlength=256)
        to_output = np.c_[best, mean].T @ miss + 1e-4 * self.output
        return [to_bytes, to_filters, to_top.sum(0), to_output, np.array([miss.sum()], np.float32)]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probabilities for whole texts, given their bytes in a row."""
        sizes = np.diff(offsets)
        full = padded_size(sizes)
        at = np.r_[0, np.cumsum(full)]
        padded = np.full(at[-1], 32, np.uint8)
        padded[np.arange(len(data)) + np.repeat(at[:-1] - offsets[:-1], sizes)] = data
        chunks = (full - CHUNK_BYTES) // STEP_BYTES + 1
        start = np.r_[0, np.cumsum(chunks)]
        begins = np.repeat(at[:-1], chunks) + (np.arange(start[-1]) - np.repeat(start[:-1], chunks)) * STEP_BYTES
        top = np.empty((start[-1], FILTERS), np.float32)
        for low in range(0, len(begins), SLICE):
            rows = padded[begins[low : low + SLICE, None] + np.arange(CHUNK_BYTES)]
            top[low : low + SLICE] = (_windows(self.bytes[rows].reshape(len(rows), -1)) @ self.filters).max(1)
        top = np.maximum(top + self.offset, 0)
        best, mean = np.maximum.reduceat(top, start[:-1]), np.add.reduceat(top, start[:-1]) / chunks[:, None]
        return 1 / (1 + np.exp(-np.clip(np.c_[best, mean] @ self.output + self.bias, -30, 30)))


def _scores(batches: Iterator[pa.RecordBatch], network: ByteNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = texts_to_bytes(batch.column(1))
        for low, high in slices(offsets, 1 << 20):
            score = network.score(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), pa.array(score.astype(np.float64))], names=["doc_id", "score"]
            )


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """Score every document with a network fitted on ``labels`` (id and 0 or 1).

    Returns one row per input row: ``doc_id, score`` (0 to 1).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    # The number of sampled texts is bounded by its parameter, whatever the tables hold.
    sample = per_label_sample(known.where("label in (0, 1)").distinct(), "label", "doc_id", SAMPLE_PER_LABEL)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    rows = texts.join(F.broadcast(sample), "doc_id").select("label", text).toPandas()
    network = ByteNetwork()
    if len(rows):
        rows = rows.sort_values(["label", "text"])
        network.fit([chunks_of(bytes(x)) for x in rows["text"]], rows["label"].to_numpy(np.float32))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return texts.mapInArrow(lambda b: _scores(b, shared.value), "doc_id long, score double")
