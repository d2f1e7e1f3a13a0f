"""Pack documents into fixed-length token sequences along a space-filling curve.

Every document becomes token ids and a hashed bag-of-tokens vector, projected
to a few dimensions. Its place on a Hilbert curve through that space is its
sort key, so similar documents lie near each other. Documents are
range-partitioned and sorted by that key, and each partition writes its
documents one after another into sequences, cutting at sequence ends. Only
the last sequence of a partition has padding.

Ties on the curve (copies of one document, say) are ordered and divided by
document id, so a text that fills a third of the table still spreads over
many partitions.

Defined cases: a null text is empty; an empty text has the end token only.
Repeated rows are packed once each. Rows without an id are packed too. Other
columns are ignored. An empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlag.llm.storage import stored
from eventlag.llm.text_arrays import binary_column, mix

DIMENSIONS, BITS = 4, 12
FEATURES = 1 << 12
#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def _encoders(vocabulary: str) -> tuple[Tokenizer, tiktoken.Encoding | None, list[str]]:
    """The vocabulary's tokenizer, a faster equivalent if its rank file lies beside it, and its special tokens."""
    tokenizer = Tokenizer.from_file(vocabulary)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    ranks = f"{os.path.splitext(vocabulary)[0]}.tiktoken"
    if not os.path.exists(ranks):
        return tokenizer, None, special
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tokenizer, tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}), special


def encode(text: str, vocabulary: str) -> np.ndarray:
    """Token ids of a text, as the vocabulary's tokenizer gives them without added special tokens.

    The faster encoder has the same merges but its own Unicode tables, and
    knows no special tokens. It takes texts of Latin, Greek, Cyrillic and
    punctuation characters without special tokens; others go to the tokenizer.
    """
    tokenizer, fast, special = _encoders(vocabulary)
    if fast is not None and not any(s in text for s in special):
        lead = np.frombuffer(text.encode(), np.uint8)
        if text.isascii() or not ((lead >= 0xD6) & (lead != 0xE2)).any():
            return fast.encode_to_numpy(text, disallowed_special=())
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points, one row per point, each below ``2 ** bits``."""
    x = points.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        high, below = 1 << level, (1 << level) - 1
        for axis in x:
            turned = (axis & high) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


@lru_cache(1)
def _projection() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS)).astype(np.float32)


def curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents, each with at least one token."""
    feature = (mix(np.arange(int(ids.max()) + 1, dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.int64)
    weights = _projection()[feature]
    place = np.stack([np.add.reduceat(weights[ids, d], offsets[:-1]) for d in range(DIMENSIONS)], 1)
    place /= np.diff(offsets)[:, None]
    # Means over tokens lie close to 0; the arc tangent spreads them over the grid without cutting off outliers.
    grid = (np.arctan(place * 8) / np.pi + 0.5) * (1 << BITS)
    return hilbert_index(np.clip(grid, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def _tokens(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 500):
            part = batch.slice(low, 500)
            ids = [np.append(encode(t or "", vocabulary), np.uint32(end_id)) for t in part.column(1).to_pylist()]
            offsets = np.r_[0, np.cumsum([len(x) for x in ids])]
            flat = np.concatenate(ids)
            keys = curve_keys(flat, offsets)
            # Two bytes an id halve what is stored and shuffled; larger vocabularies take four.
            short = int(flat.max()) < 1 << 16
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(keys), pa.array(np.full(len(part), 2 if short else 4, np.int32)),
                 binary_column(flat.astype("<u2" if short else "<u4"), offsets)],
                names=["doc_id", "curve_key", "width", "ids"],
            )


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    at, first = 0, TaskContext.get().partitionId() << 40
    for batch in batches:
        for low in range(0, len(batch), 500):
            rows = batch.slice(low, 500).to_pydict()
            ids = [np.frombuffer(x, f"<u{w}").astype("<u4") for x, w in zip(rows["ids"], rows["width"], strict=True)]
            sizes = np.array([len(x) for x in ids])
            offsets = at + np.r_[0, np.cumsum(sizes)]
            cuts = np.arange((at // length + 1) * length, offsets[-1], length)
            starts = np.union1d(offsets[:-1], cuts)
            ends = np.append(starts[1:], offsets[-1])
            doc = np.searchsorted(offsets, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(rows["doc_id"], pa.int64()).take(pa.array(doc)),
                    pa.array(starts - offsets[doc]),
                    binary_column(np.concatenate(ids), np.append(starts, offsets[-1]) - at),
                    pa.array(sizes[doc]),
                    pa.array(first + starts // length),
                    pa.array(starts % length),
                ],
                names=["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"],
            )
            at = int(ends[-1])


def pack_along_curve(
    docs: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    ``vocabulary`` is the path of a tokenizer file on every executor. Returns
    one row per piece of a document: ``doc_id, start`` (the document's tokens
    before it), ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``
    (all of the document's, with the end token), ``sequence_id`` and
    ``offset`` (the piece's place in that sequence, without gaps).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    encoded = stored(
        texts.mapInArrow(lambda b: _tokens(b, vocabulary, end_id), "doc_id long, curve_key long, width int, ids binary"), "tokens"
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        encoded.repartitionByRange(partitions, "curve_key", F.xxhash64("doc_id"))
        .sortWithinPartitions("curve_key", F.xxhash64("doc_id"), "doc_id")
        .mapInArrow(
            lambda b: _pieces(b, length),
            "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long",
        )
    )
