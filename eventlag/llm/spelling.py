"""Group spelling variants: words one edit apart, each led to its most frequent form.

1. Words are counted, first within each task.
2. Every word of the vocabulary enters a Bloom filter. The filter is sharded by
   word length, and a word sets its bits within a single 64-bit block.
3. Each word generates its edits: every deletion, and every replacement by a
   later letter. What a word could gain by an insertion is found from the longer
   word, and a replacement by an earlier letter from the other word. Edits are
   hashed from sums over the word, without being spelled out, and probed
   against the shard of their length.
4. Only positives are spelled out and shuffled to the vocabulary, where an exact
   join removes the filter's false positives.

The filter is broadcast. A vocabulary that needs more than ``FILTER_BYTES`` is
split by hash into parts, which are probed one after another, so its size has
a bound.

Defined cases: null and empty texts have no words. Repeated rows count each
time. Words without a near word are their own root. Other columns are ignored.
An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.storage import stored
from eventlag.llm.text_arrays import mix

#: Words are runs of these letters; A-Z counts as a-z.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS = np.r_[ord("a") : ord("z") + 1, 0xC0:0x100]
#: Filter bits per word and bits that a word sets; about one edit in 2,000 is a false positive.
BITS_PER_WORD, BITS_SET = 32, 5
FILTER_BYTES = 1 << 26
#: Blocks of the filter that are put together in one task.
SEGMENT = 1 << 13
#: Characters of a text that are searched at once, and different words that a task counts before it passes them on.
SLICE, COUNTED = 1 << 20, 1 << 18
_BASE = 0x9E3779B97F4A7C15


def text_slices(text: str, limit: int = SLICE) -> Iterator[str]:
    """Consecutive parts of a text of about ``limit`` characters that don't cut a word."""
    at = 0
    while at < len(text):
        end = min(at + limit, len(text))
        if end < len(text) and (rest := WORD.match(text, end)):
            end = rest.end()
        yield text[at:end]
        at = end


def _task_counts(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return rows

    for batch in batches:
        for text in batch.column(0):
            for part in text_slices(text.as_py() or ""):
                # Lower case of bytes changes A-Z only.
                counts.update(w for w in WORD.findall(part.encode().lower().decode()) if len(w) >= min_chars)
            if len(counts) > COUNTED:
                yield flush()
    if counts:
        yield flush()


def word_counts(docs: DataFrame, min_chars: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """Words of at least ``min_chars`` letters with their number of occurrences ``n``, at least ``min_count``."""
    parts = docs.select(text_col).mapInArrow(lambda b: _task_counts(b, min_chars), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Spelled:
    """Words as flat arrays of letters, with sums from which the hash of any edit follows."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.word = np.repeat(np.arange(len(words)), self.length)
        self.first = np.cumsum(self.length) - self.length
        self.place = np.arange(len(self.letters)) - self.first[self.word]
        longest = int(self.length.max(initial=0)) + 1
        self.power = np.full(longest, _BASE, np.uint64)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        self.sums = np.r_[np.uint64(0), np.cumsum(self.value(self.letters) * self.power[self.place])]

    @staticmethod
    def value(letters: np.ndarray) -> np.ndarray:
        """A random 64-bit value for each letter."""
        return mix(letters.astype(np.uint64) + np.uint64(1))

    def hashes(self) -> np.ndarray:
        """Hash of every word."""
        return mix(self.sums[self.first + self.length] - self.sums[self.first])

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Letters whose deletion gives different words, and the hashes of these."""
        follows = np.r_[self.letters[1:] == self.letters[:-1], False] & (self.place + 1 < self.length[self.word])
        at = np.flatnonzero(~follows)
        word = self.word[at]
        before = self.sums[at] - self.sums[self.first[word]]
        after = self.sums[self.first[word] + self.length[word]] - self.sums[at + 1]
        return at, mix(before + after * np.uint64(pow(_BASE, -1, 1 << 64)))

    def replacements(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Letters before ``letter``, and the hashes of the words with it in their place."""
        at = np.flatnonzero(self.letters < letter)
        word = self.word[at]
        whole = self.sums[self.first[word] + self.length[word]] - self.sums[self.first[word]]
        change = self.value(np.array([letter])) - self.value(self.letters[at])
        return at, mix(whole + change * self.power[self.place[at]])


class LengthFilter:
    """One part of the blocked Bloom filter, a shard for each word length."""

    def __init__(self, sizes: dict[int, int], part: int, parts: int):
        """``sizes`` has the number of words of each length in this part."""
        self.part, self.parts = part, parts
        self.blocks = np.zeros(max(sizes, default=0) + 1, np.uint64)
        for length, n in sizes.items():
            self.blocks[length] = n * BITS_PER_WORD // 64 + 1
        self.first = np.r_[np.uint64(0), np.cumsum(self.blocks)]
        self.bits: np.ndarray | None = None

    def cells(self, hashes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of some words' hashes."""
        block = self.first[length] + ((hashes >> np.uint64(32)) * self.blocks[length] >> np.uint64(32))
        bits = np.zeros(len(hashes), np.uint64)
        for k in range(BITS_SET):
            bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
        return block, bits

    def owns(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes belong to this part."""
        return mix(hashes) % np.uint64(self.parts) == np.uint64(self.part)

    def may_have(self, hashes: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Which words this part may hold: all that it does, and a few others."""
        known = np.flatnonzero(length < len(self.blocks))
        known = known[self.blocks[length[known]] > 0]
        if self.parts > 1:
            known = known[self.owns(hashes[known])]
        block, bits = self.cells(hashes[known], length[known])
        found = np.zeros(len(hashes), bool)
        found[known] = self.bits[block] & bits == bits
        return found


def _length_counts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Words by length and part."""
    for batch in batches:
        words = Spelled(batch.column(0).to_pylist())
        part = (mix(words.hashes()) % np.uint64(parts)).astype(np.int64)
        found = pd.DataFrame({"length": words.length, "part": part}).value_counts().reset_index(name="n")
        yield pa.RecordBatch.from_pandas(found, preserve_index=False)


def _filter(vocabulary: DataFrame, shape: LengthFilter) -> LengthFilter:
    """The filter part with its bits, which are put together by segments in all tasks."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Spelled(batch.column(0).to_pylist())
            hashes = words.hashes()
            own = shape.owns(hashes)
            block, bits = shape.cells(hashes[own], words.length[own])
            yield pa.RecordBatch.from_arrays(
                [pa.array((block // SEGMENT).astype(np.int64)), pa.array((block % SEGMENT).astype(np.int64)), pa.array(bits.view(np.int64))],
                names=["segment", "block", "bits"],
            )

    def segment(pdf: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(SEGMENT, np.uint64)
        np.bitwise_or.at(bits, pdf["block"].to_numpy(), pdf["bits"].to_numpy().view(np.uint64))
        return pd.DataFrame({"segment": pdf["segment"].iloc[:1], "bits": [bits.tobytes()]})

    kind = "segment long, block long, bits long"
    found = vocabulary.select("word").mapInArrow(cells, kind).groupBy("segment").applyInPandas(segment, "segment long, bits binary")
    filled = LengthFilter({}, shape.part, shape.parts)
    filled.blocks, filled.first = shape.blocks, shape.first
    filled.bits = np.zeros((int(shape.first[-1]) // SEGMENT + 1) * SEGMENT, np.uint64)
    for row in found.toLocalIterator():
        filled.bits[row["segment"] * SEGMENT : (row["segment"] + 1) * SEGMENT] = np.frombuffer(row["bits"], np.uint64)
    return filled


def _candidates(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Words with those of their edits that the filter lets pass, spelled out."""
    known = shared.value
    for batch in batches:
        for low in range(0, batch.num_rows, 4096):
            rows = batch.slice(low, 4096)
            own = rows.column(0).to_pylist()
            words = Spelled(own)
            source, edits = [], []
            at, hashes = words.deletions()
            at = at[known.may_have(hashes, words.length[words.word[at]] - 1)]
            for word, place in zip(words.word[at].tolist(), words.place[at].tolist(), strict=True):
                source.append(word)
                edits.append(own[word][:place] + own[word][place + 1 :])
            for letter in LETTERS.tolist():
                at, hashes = words.replacements(letter)
                at = at[known.may_have(hashes, words.length[words.word[at]])]
                for word, place in zip(words.word[at].tolist(), words.place[at].tolist(), strict=True):
                    source.append(word)
                    edits.append(own[word][:place] + chr(letter) + own[word][place + 1 :])
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(source, pa.int64())) for c in rows.columns), pa.array(edits, pa.string())], names=["word", "n", "edit"]
            )


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """All pairs of words one edit apart, in both directions: ``word, near, near_n``.

    ``vocabulary`` has different words and their number of occurrences ``n``.
    """
    spark = vocabulary.sparkSession
    total = vocabulary.count()
    parts = total * BITS_PER_WORD // 8 // filter_bytes + 1
    sizes: dict[int, dict[int, int]] = {part: {} for part in range(parts)}
    counted = vocabulary.select("word").mapInArrow(lambda b: _length_counts(b, parts), "length long, part long, n long")
    for row in counted.groupBy("length", "part").agg(F.sum("n").alias("n")).toLocalIterator():
        sizes[row["part"]][row["length"]] = row["n"]
    exact = vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n"))
    found = None
    for part in range(parts):
        shared = spark.sparkContext.broadcast(_filter(vocabulary, LengthFilter(sizes[part], part, parts)))
        passed = vocabulary.select("word", "n").mapInArrow(lambda b, s=shared: _candidates(b, s), "word string, n long, edit string")
        pairs = stored(passed.join(exact, "edit"), "near-words")
        found = pairs if found is None else found.unionByName(pairs)
    return found.select(F.col("word"), F.col("edit").alias("near"), F.col("edit_n").alias("near_n")).unionByName(
        found.select(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )


def spelling_variants(vocabulary: DataFrame, ratio: int = 10, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Every word with its form and root: ``word, form, root, n, n_near, form_n``.

    A word's form is its most frequent near word (of equals the first in
    code-point order) if that occurs at least ``ratio`` times as often; the
    root is where forms lead to. ``n_near`` counts near words.
    """
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    nearest = near_words(vocabulary, filter_bytes).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    led = F.col("best.near_n") >= ratio * F.col("n")
    words = stored(
        vocabulary.join(nearest, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(led, F.col("best.near")).alias("form"),
            F.when(led, F.col("best.near_n")).alias("form_n"),
        ),
        "forms",
    )
    # Each step to a form multiplies n by the ratio, which bounds the length of a chain; each pass doubles the reach.
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    chains, reach = words.where("form is not null").select("word", F.col("form").alias("root")), 1
    while ratio**reach <= most:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = stored(chains.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reach *= 2
    return words.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
