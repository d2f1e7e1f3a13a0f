"""Align the tokens of two tokenizers within every text.

Wherever a token of both ends at the same byte, the text is cut; what lies
between two cuts is a group of tokens that stand for the same bytes. Groups
can't be found from one part of a text alone, as its first and last tokens may
belong to groups that begin or end elsewhere. A part is therefore described by
a fragment: an open head, closed groups and an open tail. Fragments that
follow one another compose to the fragment of both, and the order in which
they are composed makes no difference.

1. Texts of at most ``CHUNK`` bytes are one fragment, made where they are read.
2. Longer texts are divided into byte ranges, which spread over all tasks. Each
   range is encoded from the last safe cut before it to the first one after
   it, and has the tokens that begin within it. Neighbouring fragments are
   composed ``FAN_IN`` at a time until one is left.
3. Documents are counted for each linked pair of ids, first within each task.
   Pairs that two documents or more have are broadcast in parts of at most
   about ``TABLE_PAIRS``, one part after another.

Safe cuts are single spaces between printable ASCII characters, where neither
tokenizer merges. Text without any is encoded as a whole.

Defined cases: null and empty texts have no tokens. Neither have texts that the
tokens don't give back byte by byte. Repeated rows count each time, also as
documents. Other columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlag.llm.curve_packing import _encoders
from eventlag.llm.storage import stored
from eventlag.llm.text_arrays import texts_to_bytes

CHUNK, FAN_IN = 1 << 18, 8
#: Linked pairs in one broadcast table (16 bytes each), and pairs that a task gathers before it counts them.
TABLE_PAIRS, GATHERED = 1 << 21, 1 << 22
#: A pair is the first vocabulary's id times this, plus the second's.
PAIR = 1 << 24
#: Stands for a missing document id.
NO_ID = -(1 << 63)


class Tokens(NamedTuple):
    """Ids of consecutive tokens of both vocabularies, and the bytes at which they end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:  # type: ignore[override]
        return Tokens(*(np.concatenate(both) for both in zip(self, other, strict=True)))


class Groups(NamedTuple):
    """Closed groups: token, group and link counts, their text, and the different linked pairs with how often each is linked."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    text: bytes
    pairs: np.ndarray
    times: np.ndarray

    def __add__(self, other: Groups) -> Groups:  # type: ignore[override]
        if not self.n_groups or not other.n_groups:
            return self if self.n_groups else other
        pairs, at = np.unique(np.r_[self.pairs, other.pairs], return_inverse=True)
        times = np.bincount(at, np.r_[self.times, other.times]).astype(np.int64)
        return Groups(*(x + y for x, y in zip(self[:4], other[:4], strict=True)), self.text + b";" + other.text, pairs, times)


class Fragment(NamedTuple):
    """Part of a text: tokens up to the first common end, closed groups, tokens after the last common end.

    Without a common end, all tokens are in ``head`` and ``body`` is None.
    """

    head: Tokens
    body: Groups | None
    tail: Tokens


_NONE = np.zeros(0, np.int64)
NO_TOKENS = Tokens(_NONE, _NONE, _NONE, _NONE)
NO_GROUPS = Groups(0, 0, 0, 0, b"", _NONE, _NONE)


@lru_cache(1)
def _decimals() -> list[bytes]:
    """Ids up to 2 ** 16 as decimal text, followed by each of the marks that end a token within its group."""
    return [b"%d%b" % (i, mark) for mark in (b",", b"|", b";") for i in range(1 << 16)]


def closed_groups(tokens: Tokens) -> Groups:
    """Groups of tokens that begin and end at common boundaries."""
    if not len(tokens.a):
        return NO_GROUPS
    # Ends are marks on the bytes, so that counting up to a byte takes the place of sorting and searching.
    first = min(tokens.a_ends[0], tokens.b_ends[0])
    a_ends, b_ends = tokens.a_ends - first, tokens.b_ends - first
    a_marks, b_marks = np.zeros((2, a_ends[-1] + 1), bool)
    a_marks[a_ends] = b_marks[b_ends] = True
    a_before, b_before = np.cumsum(a_marks) - a_marks, np.cumsum(b_marks) - b_marks
    # Each stretch between neighbouring ends lies in one token of either side: one link.
    ends, common = np.flatnonzero(a_marks | b_marks), np.flatnonzero(a_marks & b_marks)
    pairs, times = np.unique(tokens.a[a_before[ends]] * PAIR + tokens.b[b_before[ends]], return_counts=True)
    # A group's tokens of the first side come after all tokens of the groups before it, those of the second after its first side.
    a_upto, b_upto = a_before[common] + 1, b_before[common] + 1
    a_place = np.arange(len(a_ends)) + np.repeat(np.r_[0, b_upto[:-1]], np.diff(a_upto, prepend=0))
    b_place = np.arange(len(b_ends)) + np.repeat(a_upto, np.diff(b_upto, prepend=0))
    marked = np.empty(len(a_ends) + len(b_ends), np.int64)
    marked[a_place], marked[b_place] = tokens.a, tokens.b
    marked[a_place[a_upto - 1]] += 1 << 16
    marked[b_place[b_upto - 1]] += 1 << 17
    text = b"".join(map(_decimals().__getitem__, marked.tolist()))[:-1]
    return Groups(len(tokens.a), len(tokens.b), len(common), len(ends), text, pairs, times)


def _cut(tokens: Tokens, end: int) -> tuple[Tokens, Tokens]:
    """Tokens that end at or before a byte, and those after it."""
    a, b = np.searchsorted(tokens.a_ends, end, "right"), np.searchsorted(tokens.b_ends, end, "right")
    return Tokens(tokens.a[:a], tokens.a_ends[:a], tokens.b[:b], tokens.b_ends[:b]), Tokens(
        tokens.a[a:], tokens.a_ends[a:], tokens.b[b:], tokens.b_ends[b:]
    )


def fragment(tokens: Tokens) -> Fragment:
    """The fragment of some consecutive tokens."""
    common = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    if not len(common):
        return Fragment(tokens, None, NO_TOKENS)
    head, rest = _cut(tokens, common[0])
    closed, tail = _cut(rest, common[-1])
    return Fragment(head, closed_groups(closed), tail)


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two parts of a text that follow one another."""
    between = fragment((left.head if left.body is None else left.tail) + right.head)
    if left.body is None:
        if right.body is None:
            return between
        return Fragment(between.head, between.body + right.body, right.tail)
    if between.body is None:
        return Fragment(left.head, left.body, between.head)
    body = left.body + closed_groups(between.head) + between.body
    return Fragment(left.head, body, between.tail) if right.body is None else Fragment(left.head, body + right.body, right.tail)


def whole(found: Fragment) -> Groups:
    """The groups of a whole text, whose first byte is a common boundary too."""
    return NO_GROUPS if found.body is None else closed_groups(found.head) + found.body


class Aligner:
    """The two tokenizers, with the bytes of each of their tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.tokenizer, self.fast, _ = _encoders(byte_vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.a_bytes = _byte_level_tokens(self.tokenizer)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        ]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, t), np.int64, len(t)) for t in (self.a_bytes, self.b_bytes))

    def _ids(self, text: str) -> np.ndarray:
        """Ids of the first vocabulary; its faster encoder takes scripts on which Unicode tables agree."""
        if self.fast is not None:
            lead = np.frombuffer(text.encode(), np.uint8)
            if not ((lead >= 0xD6) & (lead != 0xE2)).any():
                return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64)

    def tokens(self, text: str) -> Tokens | None:
        """Tokens of a text with a space before it; None if they don't give back its bytes."""
        spaced = " " + text
        a, b = self._ids(spaced), np.array(self.pieces.encode(text), np.int64)
        data = spaced.encode()
        if any(b"".join(map(t.__getitem__, ids.tolist())) != data for t, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            return None
        return Tokens(a, np.cumsum(self.a_sizes[a]), b, np.cumsum(self.b_sizes[b]))


def _byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of a byte-level vocabulary's tokens.

    Its tokens are written with printable characters: bytes that are printable
    in Latin-1 stand for themselves, the others for characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {i for i, token in tokenizer.get_added_tokens_decoder().items() if token.special}
    written = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [token.encode() if i in special else bytes(byte[c] for c in token) for i, token in enumerate(written)]


@lru_cache(1)
def _aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
_RESULT = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links"))]
                    + [("groups_sha256", pa.string()), ("pairs", pa.binary()), ("times", pa.binary())])


def _row(doc_id: int | None, groups: Groups) -> tuple:
    digest = hashlib.sha256(groups.text).hexdigest() if groups.n_groups else ""
    return doc_id, *groups[:4], digest, groups.pairs.tobytes(), groups.times.astype(np.int32).tobytes()


def _short_texts(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(*files)
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(low, 256).columns), strict=True):
                tokens = aligner.tokens(text) if text else None
                rows.append(_row(doc_id, closed_groups(tokens) if tokens else NO_GROUPS))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _RESULT.types, strict=True)], schema=_RESULT)


def _safe_cut(data: np.ndarray, spaces: np.ndarray, at: int, after: bool) -> int:
    """The last safe cut up to a byte, or the first one from it on."""
    where = np.searchsorted(spaces, at, "left" if after else "right")
    if after:
        return int(spaces[where]) if where < len(spaces) else len(data)
    return int(spaces[where - 1]) if where else 0


def _windows(batches: Iterator[pa.RecordBatch], chunk: int) -> Iterator[pa.RecordBatch]:
    """Byte ranges of long texts, each with the text between the safe cuts around it."""
    for batch in batches:
        data, offsets = texts_to_bytes(batch.column(2))
        for row in range(batch.num_rows):
            own = np.r_[np.uint8(32), data[offsets[row] : offsets[row + 1]]]
            plain = (own > 32) & (own < 127)
            spaces = np.flatnonzero((own[1:-1] == 32) & plain[:-2] & plain[2:]) + 1
            for k, low in enumerate(range(0, len(own), chunk)):
                high = min(low + chunk, len(own))
                first, last = _safe_cut(own, spaces, low, False), _safe_cut(own, spaces, high, True)
                values = [[k], [first], [low], [high], [own[first + 1 : last].tobytes().decode()]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), batch.column(1).slice(row, 1), *(pa.array(v) for v in values)],
                    names=["doc_id", "text_hash", "chunk", "first", "low", "high", "text"],
                )


PARTS = ("head", "tail")
FRAGMENTS = (
    "doc_id long, text_hash long, chunk long, copies long, valid boolean, closed boolean, counts array<long>, groups binary, pairs binary, times binary, "
    + ", ".join(f"{part}_{field} binary" for part in PARTS for field in Tokens._fields)
)


def _packed(found: Fragment | None) -> dict:
    valid = found is not None
    found = found or Fragment(NO_TOKENS, None, NO_TOKENS)
    body = found.body or NO_GROUPS
    tokens = {f"{part}_{field}": getattr(getattr(found, part), field).tobytes() for part in PARTS for field in Tokens._fields}
    closed = {"closed": found.body is not None, "counts": list(body[:4]), "groups": body.text}
    return {"valid": valid, **closed, "pairs": body.pairs.tobytes(), "times": body.times.tobytes(), **tokens}


def _unpacked(row) -> Fragment:
    head, tail = (Tokens(*(np.frombuffer(getattr(row, f"{part}_{field}"), np.int64) for field in Tokens._fields)) for part in PARTS)
    body = Groups(*map(int, row.counts), row.groups, np.frombuffer(row.pairs, np.int64), np.frombuffer(row.times, np.int64))
    return Fragment(head, body if row.closed else None, tail)


def _range_fragments(batches: Iterator[pd.DataFrame], files: tuple[str, str]) -> Iterator[pd.DataFrame]:
    """The fragment of the tokens that begin within each byte range."""
    aligner = _aligner(*files)
    for pdf in batches:
        for row in pdf.itertuples():
            tokens = aligner.tokens(row.text)
            if tokens is not None:
                ids_ends = []
                for ids, ends in (tokens[:2], tokens[2:]):
                    starts = row.first + np.r_[0, ends[:-1]]
                    own = (starts >= row.low) & (starts < row.high)
                    ids_ends += [ids[own], row.first + ends[own]]
                tokens = fragment(Tokens(*ids_ends))
            yield pd.DataFrame([{"doc_id": row.doc_id, "text_hash": row.text_hash, "chunk": row.chunk, "copies": row.copies, **_packed(tokens)}])


def _composed(pdf: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring fragments as one."""
    pdf = pdf.sort_values("chunk")
    found = reduce(compose, map(_unpacked, pdf.itertuples())) if pdf["valid"].all() else None
    same = pdf[["doc_id", "text_hash", "chunk", "copies"]].iloc[:1].reset_index(drop=True)
    return pd.concat([same.assign(chunk=same["chunk"] // FAN_IN), pd.DataFrame([_packed(found)])], axis=1)


def _finished(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = _RESULT.names
    for pdf in batches:
        for row in pdf.itertuples():
            groups = whole(_unpacked(row)) if row.valid else NO_GROUPS
            yield pd.DataFrame([_row(row.doc_id, groups)] * row.copies, columns=names)


def _long_texts(texts: DataFrame, files: tuple[str, str], chunk: int) -> DataFrame:
    """Groups of long texts, whose ranges are worked on in all tasks."""
    kind = "doc_id long, text_hash long, chunk long, first long, low long, high long, text string"
    key = ["doc_id", "text_hash", "chunk"]
    # pandas has no null among whole numbers.
    texts = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    ranges = texts.mapInArrow(lambda b: _windows(b, chunk), kind).groupBy(key)
    # Repeated rows are worked on once; the shuffle spreads a text's ranges.
    ranges = ranges.agg(F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("first", "low", "high", "text")))
    fragments = stored(ranges.mapInPandas(lambda b: _range_fragments(b, files), FRAGMENTS), "fragments")
    left = fragments.agg(F.max("chunk")).first()[0] or 0
    while left:
        fragments = fragments.groupBy("doc_id", "text_hash", F.floor(F.col("chunk") / FAN_IN).alias("part")).applyInPandas(_composed, FRAGMENTS)
        left //= FAN_IN
    return fragments.mapInPandas(_finished, RESULT).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents in which each pair is linked, over up to ``GATHERED`` pairs at a time."""
    held: list[np.ndarray] = []
    size = 0

    def flush() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], names=["pair", "n"])

    for batch in batches:
        for pairs in batch.column(0):
            held.append(np.frombuffer(pairs.as_py(), np.int64))
            size += len(held[-1])
            if size > GATHERED:
                yield flush()
                size = 0
    if held:
        yield flush()


def _scored(batches: Iterator[pa.RecordBatch], table, best, part: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Add the counts of one part of the pairs to each document's sums."""
    (known, counts), highest = table.value, best.value
    for batch in batches:
        sums = []
        for pairs, times in zip(batch.column("pairs"), batch.column("times"), strict=True):
            pair, linked = np.frombuffer(pairs.as_py(), np.int64), np.frombuffer(times.as_py(), np.int32)
            if parts > 1:
                own = pair % parts == part
                pair, linked = pair[own], linked[own]
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            # Pairs that the table lacks are linked in this document only.
            n = np.where(known[at] == pair, counts[at], 1) if len(known) else np.ones(len(pair), np.int64)
            sums.append((int(linked[n == highest[pair // PAIR]].sum()), int((linked * n).sum())))
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        for k, name in enumerate(("n_best", "count_sum")):
            columns[name] = pa.array(np.array([s[k] for s in sums], np.int64) + columns[name].to_numpy())
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def align_tokens(
    docs: DataFrame,
    byte_vocabulary: str,
    piece_model: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk: int = CHUNK,
    table_pairs: int = TABLE_PAIRS,
) -> DataFrame:
    """Groups and links between a byte-level vocabulary (A) and a sentence-piece model (B).

    Returns one row per input row: ``doc_id, n_a, n_b`` (tokens), ``n_groups``,
    ``n_links`` (pairs of tokens that share bytes), ``n_best`` (links whose pair
    of ids is linked in as many documents as any of the same A id),
    ``count_sum`` (those numbers of documents over all links) and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``. The text
    is taken with a space before it.
    """
    spark, files = docs.sparkSession, (byte_vocabulary, piece_model)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.octet_length("text") > chunk, F.lit(False))
    short = texts.where(~is_long).select("doc_id", "text").mapInArrow(lambda b: _short_texts(b, files), RESULT)
    aligned = stored(short.unionByName(_long_texts(texts.where(is_long), files, chunk)), "aligned")

    counted = aligned.select("pairs").mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counted.where("n > 1"), "pair-counts")
    # At most one row for each id of the first vocabulary.
    top = counts.groupBy(F.floor(F.col("pair") / PAIR).alias("a")).agg(F.max("n").alias("n")).toPandas()
    highest = np.ones(1 << 16, np.int64)
    highest[top["a"].to_numpy(np.int64)] = top["n"]
    best = spark.sparkContext.broadcast(highest)

    parts = counts.count() // table_pairs + 1
    scored = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        own = counts.where(F.pmod("pair", F.lit(parts)) == part).toPandas().sort_values("pair")
        table = spark.sparkContext.broadcast((own["pair"].to_numpy(np.int64), own["n"].to_numpy(np.int64)))
        scored = scored.mapInArrow(lambda b, t=table, p=part: _scored(b, t, best, p, parts), scored.schema)
        if part < parts - 1:
            scored = stored(scored, "scored")
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def vocabulary_files(folder: str | None = None) -> tuple[str, str]:
    """The two vocabularies in a folder of tokenizer files, by default that of ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
