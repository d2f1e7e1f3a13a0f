"""Token groups and links against a plain version, and composition of fragments in any order."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventlag.llm.token_alignment import Tokens, align_tokens, closed_groups, compose, fragment, vocabulary_files, whole

TEXTS = [
    "The committee's re-election, naïve or not, cost 1,234.50 in Zürich.",
    "The committee's re-election, naïve or not, cost 1,234.50 in Zürich.",
    " two  spaces and\ttabs\n\nlines <|endoftext|> </s> <0x0A> don't",
    "日本語のテキスト and 𝄞 music",
    "a mark ▁ that the pieces can't give back",
    "",
    None,
    " ",
    "x" * 300,
]


def _plain(texts):
    """Tokens as byte spans, one text and one pair at a time."""
    a_file, b_file = vocabulary_files()
    byte_level, pieces = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    byte_level.encode_special_tokens = True
    with open(a_file.replace(".json", ".tiktoken"), "rb") as lines:
        a_bytes = {int(i): base64.b64decode(t) for t, i in map(bytes.split, lines)}

    def b_bytes(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        data = (" " + (text or "")).encode()
        sides = []
        for ids, table in (
            (byte_level.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes.__getitem__),
            (pieces.encode(text or ""), b_bytes),
        ):
            at, spans = 0, []
            for i in ids:
                spans.append((i, at, at + len(table(i))))
                at = spans[-1][2]
            sides.append(spans if b"".join(map(table, ids)) == data else None)
        if not text or None in sides:
            rows.append(([], [], [], []))
            continue
        a, b = sides
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        counts.update(set(links))
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [[[str(x[0]) for x in side if low < x[2] <= high] for side in sides] for low, high in zip([0, *cuts], cuts, strict=False)]
        rows.append((a, b, groups, links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = []
    for a, b, groups, links in rows:
        written = ";".join("|".join(",".join(side) for side in g) for g in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if links else ""
        n_best = sum(counts[p] == best[p[0]] for p in links)
        out.append((len(a), len(b), len(groups), len(links), n_best, sum(counts[p] for p in links), digest))
    return out


@pytest.mark.parametrize(("chunk", "table_pairs"), [(1 << 18, 1 << 21), (20, 60)])
def test_alignment_equals_a_plain_version(spark, chunk, table_pairs):
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(TEXTS)]
    rows += [rows[0], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string")
    got = align_tokens(docs, *vocabulary_files(), chunk=chunk, table_pairs=table_pairs)
    want = [(i, *found) for (i, _, _), found in zip(rows, _plain([t for _, t, _ in rows]), strict=True)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert align_tokens(docs.limit(0), *vocabulary_files()).count() == 0


def test_fragments_compose_in_any_order():
    draw = random.Random(5)
    for _ in range(200):
        size = draw.randint(1, 40)
        ends = [np.array(sorted({*draw.sample(range(1, size + 1), draw.randint(0, size)), size})) for _ in range(2)]
        ids = [np.arange(len(e)) + 1 for e in ends]
        everything = Tokens(ids[0], ends[0], ids[1], ends[1])
        cuts = sorted(draw.choices(range(size + 1), k=draw.randint(0, 5)))
        parts = []
        for low, high in zip([0, *cuts], [*cuts, size], strict=True):
            own = [(np.r_[0, e[:-1]] >= low) & (np.r_[0, e[:-1]] < high) for e in ends]
            parts.append(fragment(Tokens(ids[0][own[0]], ends[0][own[0]], ids[1][own[1]], ends[1][own[1]])))
        while len(parts) > 1:
            k = draw.randrange(len(parts) - 1)
            parts[k : k + 2] = [compose(parts[k], parts[k + 1])]
        got, want = whole(parts[0]), closed_groups(everything)
        assert got[:5] == want[:5]
        assert (got.pairs == want.pairs).all() and (got.times == want.times).all()
