"""Month-end close choice against a plain-Python pick, including extreme ids and times."""

from __future__ import annotations

import datetime as dt
import random

from eventlag.operators import quality, quotes


def pick_reference(rows):
    """Latest quoted_at wins; among equal times the smallest quote_id; nulls lowest."""
    best = {}
    for qid, sym, ts, close in rows:
        month = None if ts is None else dt.date(ts.year, ts.month, 1)
        order = (ts is not None, ts or dt.datetime.min, qid is not None, -(qid or 0))
        k = (sym, month)
        if k not in best or order > best[k][0]:
            best[k] = (order, close, ts)
    return {k: (v[1], v[2]) for k, v in best.items()}


def test_monthly_close_matches_reference(spark):
    rng = random.Random(13)
    base = [dt.datetime(1965, 3, 31, 23, 59, 59), dt.datetime(2020, 2, 29, 12), dt.datetime(2038, 1, 19, 3, 14, 8)]
    ids = [-(2**63), 2**63 - 1, 0, 1, -1, 7, None]
    rows = []
    for i in range(400):
        ts = rng.choice(base) + dt.timedelta(microseconds=rng.choice([0, 1, 2, 86_400_000_000]))
        qid = rng.choice(ids) if rng.random() < 0.3 else rng.randint(-10**12, 10**12)
        rows.append((qid, rng.choice("AB"), ts, round(rng.uniform(1, 100), 2)))
    rows += [(5, "A", None, 1.0), (3, "A", None, 2.0)]
    # Distinct closes per (quoted_at, quote_id), so the winner is unambiguous.
    seen, unique_rows = set(), []
    for r in rows:
        if (r[0], r[1], r[2]) not in seen:
            seen.add((r[0], r[1], r[2]))
            unique_rows.append(r)
    df = spark.createDataFrame(unique_rows, "quote_id long, symbol string, quoted_at timestamp_ntz, close double")
    got = {(r["symbol"], r["date"]): (r["close"], r["last_quoted_at"]) for r in quotes.monthly_close(df).collect()}
    assert got == pick_reference(unique_rows)


def test_merged_picks_equal_one_pass(spark):
    rng = random.Random(4)
    rows = [
        (rng.randint(0, 50), rng.choice("XYZ"), dt.datetime(2001, rng.randint(1, 12), rng.randint(1, 28), rng.randint(0, 3)),
         float(rng.randint(1, 9)))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "quote_id long, symbol string, quoted_at timestamp_ntz, close double")
    one = quotes.close_picks(df)
    half = quotes.close_picks(df.where("quote_id < 25")).unionByName(quotes.close_picks(df.where("quote_id >= 25")))
    merged = quotes.merge_close_picks(half)
    key = ["symbol", "date", "quoted_at", "quote_id"]
    assert sorted(tuple(r[k] for k in key) for r in one.collect()) == sorted(tuple(r[k] for k in key) for r in merged.collect())


def test_key_checks_spread_with_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    rows = [(k, k % 7) for k in range(2000)] + [(3, 3), (3, 3), (None, 1), (None, 1)]
    found = quality.repeated_keys(spark.createDataFrame(rows, "a int, b int"), "pairs", ["a", "b"])
    assert found.rdd.getNumPartitions() == 21
    assert [tuple(r) for r in found.collect()] == [("pairs", "3|3", 3)]
