"""Find licences in documents with a suffix automaton of licence words.

All phrases and notices form one generalised suffix automaton over words. A
document is streamed through it, which gives, at every word, the longest run
ending there that occurs in some notice (the matching statistics). Runs that
can't be extended are chained along each notice; a chain that covers enough of
a notice's words is a span with that licence. Phrases are read off the same
pass: one ends wherever the current run has it as a suffix.

Words that no notice has reset the automaton, so only stretches of licence
words are walked one by one; the rest of a text is handled in whole arrays.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. Defined cases: null and empty texts have no words and no labels.
Repeated rows and rows without an id get one result each. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.license_texts import NOTICES, PHRASES
from eventlag.llm.text_arrays import ALPHANUMERIC, slices, texts_to_bytes, words

#: Shortest run of words that counts towards a notice.
LEAST_RUN = 3
#: Document words that may stand between two runs of one notice.
MOST_GAP = 12
#: Share of a notice's words that a chain must cover.
COVERAGE = 0.75

SPANS = "array<struct<label: string, first_word: long, n_words: long, coverage: double>>"


class Automaton:
    """Generalised suffix automaton of word sequences."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Where a state's words end: (sequence, position) pairs.
        self.ends: list[set[tuple[int, int]]] = [set()]

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, parent: int, word: int, child: int) -> int:
        """The state for the parent's words and ``word``, cut off from ``child`` if that holds longer ones."""
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._state(self.length[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def add(self, sequence: int, tokens: list[int]) -> None:
        last = 0
        for position, word in enumerate(tokens):
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
            else:
                new, parent = self._state(self.length[last] + 1, 0, {}), last
                while parent >= 0 and word not in self.next[parent]:
                    self.next[parent][word] = new
                    parent = self.link[parent]
                if parent >= 0:
                    self.link[new] = self._split(parent, word, self.next[parent][word])
                last = new
            self.ends[last].add((sequence, position))

    def finish(self) -> None:
        """Give every state the ends of all longer runs that it is a suffix of."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()


class Scanner(NamedTuple):
    automaton: Automaton
    vocabulary: np.ndarray
    labels: list[str]
    sizes: list[int]
    #: Phrases by the state that holds them: length and label.
    phrases: dict[int, tuple[int, str]]


@lru_cache(1)
def scanner() -> Scanner:
    """The automaton of all known phrases and notices; built once per process."""
    texts = [(label, phrase) for phrase, label in PHRASES.items()] + NOTICES
    found = words(*texts_to_bytes(pa.array([text for _, text in texts])), ALPHANUMERIC)
    vocabulary, ids = np.unique(found.hashes, return_inverse=True)
    sequences = [ids[a:b].tolist() for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
    automaton = Automaton()
    for k, sequence in enumerate(sequences):
        automaton.add(k, sequence)
    automaton.finish()
    phrases = {}
    for (label, _), sequence in zip(texts[: len(PHRASES)], sequences, strict=False):
        state = 0
        for word in sequence:
            state = automaton.next[state][word]
        phrases[state] = (len(sequence), label)
    return Scanner(automaton, vocabulary, [label for label, _ in texts], [len(s) for s in sequences], phrases)


def scan(tokens: np.ndarray, at: int, known: Scanner) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
    """Phrase places and longest runs ``(first word, length, state)`` of a stretch of licence words that starts at ``at``."""
    follow, link, length = known.automaton.next, known.automaton.link, known.automaton.length
    state, size, phrases, runs = 0, 0, [], []
    for position, word in enumerate(tokens.tolist(), at):
        if word not in follow[state] and size >= LEAST_RUN:
            runs.append((position - size, size, state))
        while state and word not in follow[state]:
            state = link[state]
            size = length[state]
        if word in follow[state]:
            state, size = follow[state][word], size + 1
        suffix = state
        while suffix > 0:
            n, label = known.phrases.get(suffix, (0, ""))
            if n and n <= size:
                phrases.append((position - n + 1, label))
            suffix = link[suffix]
    if size >= LEAST_RUN:
        runs.append((at + len(tokens) - size, size, state))
    return phrases, runs


def chain(runs: list[tuple[int, int, int]], known: Scanner) -> list[tuple[str, int, int, float]]:
    """Spans ``(label, first word, words, coverage)`` from runs in document order."""
    open_chains: dict[int, tuple[int, int, int, int]] = {}  # notice: first word, end, end within the notice, words covered
    spans = []

    def close(notice: int) -> None:
        first, end, _, covered = open_chains.pop(notice)
        if covered >= COVERAGE * known.sizes[notice]:
            spans.append((known.labels[notice], first, end - first, covered / known.sizes[notice]))

    for first, size, state in runs:
        places: dict[int, list[int]] = {}
        for notice, last in known.automaton.ends[state]:
            places.setdefault(notice, []).append(last + 1)
        for notice, ends in sorted(places.items()):
            if notice in open_chains:
                start, end, reached, covered = open_chains[notice]
                later = [e for e in ends if e > reached]
                if later and first - end <= MOST_GAP:
                    new = min(size, min(later) - reached, first + size - end)
                    open_chains[notice] = (start, first + size, min(later), covered + max(new, 0))
                    continue
                close(notice)
            open_chains[notice] = (first, first + size, min(ends), size)
    for notice in list(open_chains):
        close(notice)
    return sorted(set(spans), key=lambda s: (s[1], s[0], s[2]))


def _licenses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = scanner()
    for batch in batches:
        data, offsets = texts_to_bytes(batch.column(1))
        for low, high in slices(offsets):
            found = words(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], ALPHANUMERIC)
            ids = np.minimum(np.searchsorted(known.vocabulary, found.hashes), len(known.vocabulary) - 1)
            inside = known.vocabulary[ids] == found.hashes
            # Stretches of licence words, cut at the ends of texts.
            new = inside.copy()
            new[1:] &= ~inside[:-1]
            edge = found.first[:-1][np.diff(found.first) > 0]
            new[edge] = inside[edge]
            starts = np.flatnonzero(new)
            stop = ~inside
            stop[edge] = True
            stops = np.append(np.flatnonzero(stop), len(inside))
            ends = stops[np.searchsorted(stops, starts, "right")]
            long = ends - starts >= min(LEAST_RUN, *(len(p.split()) for p in PHRASES))
            phrases: list[list[tuple[int, str]]] = [[] for _ in range(high - low)]
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(high - low)]
            for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
                text = int(np.searchsorted(found.first, a, "right")) - 1
                places, own = scan(ids[a:b], a - int(found.first[text]), known)
                phrases[text] += places
                runs[text] += own
            spans = [chain(r, known) if r else [] for r in runs]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, high - low),
                    pa.array(np.diff(found.first)),
                    pa.array(
                        [[{"label": name, "first_word": at} for at, name in p] for p in phrases],
                        pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())])),
                    ),
                    pa.array(
                        [[dict(zip(("label", "first_word", "n_words", "coverage"), s, strict=True)) for s in own] for own in spans],
                        pa.list_(
                            pa.struct(
                                [("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("coverage", pa.float64())]
                            )
                        ),
                    ),
                ],
                names=["doc_id", "n_words", "phrases", "spans"],
            )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and covered notices of every document.

    Returns one row per input row: ``doc_id, n_words``, ``phrases`` (label and
    first word of every place) and ``spans`` (label, first word, words and
    coverage of every covered notice). Words count from 0.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        _licenses, f"doc_id long, n_words long, phrases array<struct<label: string, first_word: long>>, spans {SPANS}"
    )
