"""Common lines and spelling variants against plain versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlag.llm.line_dedup import drop_common_lines
from eventlag.llm.spelling import Spelled, spelling_variants, text_slices, word_counts

MENU = "Home | News | Sport | Weather | About this site | Contact"
ODD_TEXTS = [
    (1, f"first\n{MENU}\nown words"),
    (2, f"\t {MENU.upper()} \r\nsecond"),
    (3, f"{MENU}\n{MENU}\n"),
    (3, f"{MENU}\nanother text with the same id"),
    (4, MENU),
    (5, f"last\n{MENU}\n\n{MENU}"),
    (5, f"last\n{MENU}\n\n{MENU}"),
    (None, f"no id\n{MENU}"),
    (6, None),
    (7, ""),
    (8, "É" * 39 + "\n" + "É" * 40),
    (9, "É" * 39 + "\n" + "É" * 40),
    (10, "é" * 40),
    (11, "É" * 40),
    (12, "É" * 39),
    (13, "É" * 39 + "\n" + "É" * 40),
    (14, "É" * 40),
]


def _plain_lines(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    docs = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                docs[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if i is None or len(docs[key(x)]) < 5 or i == max(docs[key(x)])]
        out.append((i, len(lines), len(lines) - len(keep), "\n".join(keep)))
    return sorted(out, key=repr)


def test_common_lines_equal_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ODD_TEXTS], "doc_id long, text string, positions string")
    got = sorted((tuple(r) for r in drop_common_lines(docs).collect()), key=repr)
    assert got == _plain_lines(ODD_TEXTS)
    assert drop_common_lines(docs.limit(0)).count() == 0


WORDS = {"february": 900, "febuary": 40, "februry": 3, "febuar": 2, "februarys": 90, "fébruary": 2, "aabbccdd": 5, "abbccdd": 50, "aabbccddd": 5, "zzzzzzzz": 2}


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain_variants(words):
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) if v else None for w, v in near.items()}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}
    out = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("filter_bytes", [1 << 26, 64])
def test_spelling_variants_equal_a_plain_version(spark, filter_bytes):
    many = WORDS | {f"{a}{b}stem{c}": 1 + 11 ** (len(a) + len(c)) for a in ("", "q", "ü") for b in "xyz" for c in ("ing", "ings", "in")}
    vocabulary = spark.createDataFrame(list(many.items()), "word string, n long")
    got = sorted(tuple(r) for r in spelling_variants(vocabulary, filter_bytes=filter_bytes).collect())
    assert got == _plain_variants(many)
    assert spelling_variants(vocabulary.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Ünder under UNDER-under", "ÀÉstuary àÉstuary ÀÉSTUARY", "long " * 3000 + "longer1longest"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = dict(map(tuple, word_counts(docs, min_chars=4, min_count=1).collect()))
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 4)
    assert got == want
    assert "".join(text_slices(texts[-1], 7)) == texts[-1]
    assert all(part[-1] == " " or part.endswith(("longer", "1", "longest", "long")) for part in text_slices(texts[-1], 7))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("abcé", min_size=2, max_size=9), min_size=1, max_size=6))
def test_hashed_edits_equal_the_hashes_of_edited_words(words):
    spelled = Spelled(words)

    def hashed(edited):
        return Spelled(edited).hashes().tolist()

    at, hashes = spelled.deletions()
    edited = [words[w][:p] + words[w][p + 1 :] for w, p in zip(spelled.word[at], spelled.place[at], strict=True)]
    assert hashes.tolist() == hashed(edited)
    assert len(set(zip(spelled.word[at].tolist(), edited, strict=True))) == len(edited)
    assert {(w, words[w][:p] + words[w][p + 1 :]) for w in range(len(words)) for p in range(len(words[w]))} == set(
        zip(spelled.word[at].tolist(), edited, strict=True)
    )
    at, hashes = spelled.replacements(ord("c"))
    edited = [words[w][:p] + "c" + words[w][p + 1 :] for w, p in zip(spelled.word[at], spelled.place[at], strict=True)]
    assert hashes.tolist() == hashed(edited)
