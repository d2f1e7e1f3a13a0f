"""Near-duplicate documents and vectors against exact comparison of all pairs."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pandas as pd

from eventlag.llm.cap_join import near_duplicate_vectors
from eventlag.llm.graph import connected_components
from eventlag.llm.minhash_dedup import BANDS, ROWS, _likely, _odd_sketch, near_duplicates


def smallest_reachable(nodes, links):
    """Component of every node by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 120)] + [(7, 7), (3, 4)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = smallest_reachable({n for link in links for n in link}, links)
    assert {r["node"]: r["component"] for r in got} == {n: c for n, c in want.items() if n != c}


def test_sketches_end_similar_pairs_very_rarely():
    # At similarity 0.8, more than 41 of the 96 samples differ once in many million pairs only.
    samples = np.random.default_rng(10).integers(0, 1 << 62, (200, BANDS * ROWS)).astype(np.uint64)
    others = samples.copy()
    others[:, :41] += np.uint64(1)
    a, b = ([row.tobytes() for row in _odd_sketch(s)] for s in (samples, others))
    pairs = pd.DataFrame({"a": range(200), "b": range(200), "sketch_a": a, "sketch_b": b})
    assert sum(map(len, _likely([pairs], 0.8))) >= 180


def copies_of_copies(rng, n, words=60):
    """Texts made by changing a few words of an earlier one, so that similarities spread around the threshold."""
    texts = [[f"w{rng.randrange(5000)}" for _ in range(words)]]
    while len(texts) < n:
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(words)] = f"w{rng.randrange(5000)}"
        texts.append(text)
    return [" ".join(t) for t in texts]


def test_groups_equal_an_exact_comparison(spark):
    rng = random.Random(3)
    texts = copies_of_copies(rng, 120) + copies_of_copies(rng, 30, 12) + ["", None, " \t ", "one two", "One  TWO", "one", "two one"]
    docs = [(k * 7 % 1009, t, "x", 0) for k, t in enumerate(texts)]
    docs += [docs[0], (None, texts[0], "x", 0)]
    sets = {}
    for i, t, *_ in docs:
        w = [x for x in re.split("[ \t\n\v\f\r]+", (t or "").lower()) if x]
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    ids = [i for i in sets if i is not None]
    links = [
        (a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(ids, links)
    # Columns named like the operator's own must not disturb it.
    rows = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string, node string, bands int"), width=4).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert r["n_shingles"] == len(sets[r["doc_id"]])
        assert r["component_id"] == want.get(r["doc_id"])
        assert r["kept"] == (r["doc_id"] is None or want[r["doc_id"]] == r["doc_id"])


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vector_links_equal_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    vectors = [c + rng.standard_normal(16) * s for c in centres for s in (0, 0, 0.05, 0.1, 0.2, 0.3)]
    cells = [v.tolist() for v in vectors] + [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = smallest_reachable(range(len(cells)), [*zip(*np.nonzero(near), strict=True), (len(cells) - 2, len(cells) - 1)])
    counts = [*near.sum(1), 0, 0, 0, 0, 0, 0, 1, 1]
    rows = near_duplicate_vectors(spark.createDataFrame(list(enumerate(cells)), "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows} == {
        k: (counts[k], want[k], want[k] == k) for k in range(len(cells))
    }
    assert len(rows) == len(cells)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
