"""Repeated passages, benchmark leaks and licences against plain searches."""

from __future__ import annotations

import random

import numpy as np
import pytest

from eventlag.llm import repeated_text
from eventlag.llm.decontaminate import contaminated_documents, tile
from eventlag.llm.license_scan import scan_licenses
from eventlag.llm.repeated_text import merge_transforms, remove_repeated_text, sorted_suffixes, transform


def without_repeats(docs, length=50):
    first = {}
    for i, t in docs:
        raw = (t or "").encode()
        for k in range(len(raw) - length + 1 if i is not None else 0):
            key = raw[k : k + length]
            first[key] = min(i, first.get(key, i))
    out = []
    for i, t in docs:
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - length + 1 if i is not None else 0):
            if first[raw[k : k + length]] < i:
                gone[k : k + length] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        out.append((i, len(raw), int(gone.sum()), spans, bytes(np.frombuffer(raw, np.uint8)[~gone])))
    return sorted(out, key=str)


def test_repeats_equal_a_plain_search(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcé ") for _ in range(90)) for _ in range(4)]
    docs = []
    for i in range(50):
        parts = [rng.choice(passages)[rng.randrange(30) : rng.randrange(50, 90)] for _ in range(4)]
        docs.append((i, "".join(rng.choice("xyz\0") for _ in range(rng.randrange(30))).join(parts)))
    docs += [(60, None), (61, ""), (62, "a" * 400), (63, "b" + "a" * 150), (64, passages[0]), (64, passages[0]), (None, passages[0])]
    docs += [(70, docs[3][1]), (71, docs[3][1]), (72, "short"), (73, "short"), (74, None)]
    rows = remove_repeated_text(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    got = sorted((tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in rows), key=str)
    assert got == without_repeats(docs)


def test_a_passage_in_every_document_makes_no_large_group(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    own = lambda: "".join(rng.choice("abcdefgh") for _ in range(70))
    passages = [own() for _ in range(2)]
    docs = [(i, own() + passages[i % 7 == 0] + own()) for i in range(400)] + [(0, passages[0]), (None, passages[0])]
    merge = repeated_text._first_documents

    def noted(pdf, length):
        (tmp_path / f"{pdf['key'].iloc[0]}").write_text(str(pdf.groupby("key")["piece"].agg(lambda p: p.map(len).sum()).max()))
        return merge(pdf, length)

    monkeypatch.setattr(repeated_text, "_first_documents", noted)
    monkeypatch.setattr(repeated_text, "KEY_BYTES", 3000)
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", 3000)
    monkeypatch.setattr(repeated_text, "SAMPLE", 1)
    rows = remove_repeated_text(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    got = sorted((tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in rows), key=str)
    assert got == without_repeats(docs)
    assert 0 < max(int(p.read_text()) for p in tmp_path.iterdir()) <= 3000


def test_keys_of_one_document_are_ruled_out_however_many_there_are():
    # As many different keys in one range as some 5 GB of text have there.
    rng, number = np.random.default_rng(8), 3
    rest = rng.choice(1 << 24, 150_000, replace=False).astype("<u4")
    keys = (rest.astype(np.uint64) | np.uint64(number << 24)) << np.uint64(29)
    found = repeated_text._marks(number, np.r_[rest, rest[:9000]].view(np.uint8).reshape(-1, 4)[:, :3].tobytes(), 17)
    bitmap = np.zeros((1 << 11, 1 << 14), np.uint8)
    bitmap[number] = found
    passed = repeated_text._among(keys, bitmap.ravel())
    assert passed[:9000].all()
    assert passed[9000:].mean() < 0.02


def test_merged_transforms_are_in_order(spark):
    rng = np.random.default_rng(6)
    shards = [rng.integers(97, 99, n).astype(np.uint8) for n in (40, 1, 73)]
    orders = [sorted_suffixes(s, 8) for s in shards]
    rows, classes = merge_transforms([transform(s, o) for s, o in zip(shards, orders, strict=True)], 8)
    starts = [np.take(s, np.arange(k, k + 8), mode="wrap").tobytes() for s, o in zip(shards, orders, strict=True) for k in o]
    merged = [starts[r] for r in rows]
    assert merged == sorted(s for s in starts if starts.count(s) > 1)
    assert [a == b for a, b in zip(merged, merged[1:], strict=False)] == (np.diff(classes) == 0).tolist()


def test_rearranged_benchmark_items_are_found(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(30)] for _ in range(3)]
    noise = [word() for _ in range(200)]
    docs = [
        (1, " ".join(noise[:50] + items[0] + noise[50:])),
        (2, " ".join(items[1][15:] + noise[:20] + items[1][:15]).upper()),
        (3, " ".join(items[2][:12] + noise)),
        (4, " ".join(noise)), (5, None), (6, ""), (None, " ".join(items[0])), (1, " ".join(noise[:50] + items[0] + noise[50:])),
    ]
    bench = [(k, " ".join(t), None) for k, t in enumerate(items)] + [(9, "too short", None), (None, "no id at all in this item", None), (8, None, None)]
    rows = contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string, doc_id int")
    ).collect()
    assert sorted((r["doc_id"], r["item_id"], r["covered_words"], len(r["tiles"])) for r in rows) == [(1, 0, 30, 1), (2, 1, 30, 2)]


def test_longest_tiles_come_first_and_do_not_overlap():
    doc = np.array([0, 1, 2, 10, 11, 12, 13, 14, 15])
    item = np.array([5, 6, 7, 0, 1, 2, 3, 4, 5])
    assert tile(doc, item, 3) == [(10, 0, 8)]


@pytest.mark.parametrize(
    ("text", "phrases", "labels"),
    [
        ("Use it under the MIT-license, or under the mit license.", [("mit", 2), ("mit", 7)], set()),
        ("Licensed under the Apache License, Version 2.0.", [("apache-2", 3)], {"apache-2"}),
        ("This work is licensed under the GNU General Public License, version 3.", [], {"gpl-3"}),
        ("cc by nc cc by", [("cc-by-nc", 0)], set()),
        ("The licence of a bird is the sky.", [], set()),
        ("", [], set()),
        (None, [], set()),
    ],
)
def test_licences(spark, text, phrases, labels):
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(p["label"], p["first_word"]) for p in row["phrases"]] == phrases
    assert {s["label"] for s in row["spans"]} >= labels if labels else {s["label"] for s in row["spans"]} <= {p for p, _ in phrases}


def test_bitmap_of_repeated_keys_follows_the_text():
    def megabytes(total: int) -> float:
        return 2 ** (repeated_text.RANGE_BITS + repeated_text._bitmap_bits(total)) / 8e6

    assert megabytes(0) < megabytes(1 << 27) < megabytes(1 << 30) < megabytes(1 << 34) < 140
    assert megabytes(3_000_000) < 1
