"""Falls in unresampled quotes: known episodes, and the same result however a series is cut up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventlag.operators.daily import FallScanner, daily_fall_episodes, decisive_quotes

START = dt.datetime(2020, 1, 1)
SCHEMA = "symbol string, quoted_at timestamp_ntz, close double"


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def walk(seed: int, step: float, n: int = 3000) -> list[tuple]:
    """A random series with repeated prices, quiet and wild stretches, and now and then a zero."""
    rng, level, out = random.Random(seed), 100.0, []
    for k in range(n):
        wild = 8 if (k // 200) % 5 == 4 else 1
        level = max(level * (1 + rng.gauss(0, step) * wild), 0.5)
        out.append((f"S{seed}", at(7 * k), 0.0 if seed == 3 and k % 977 == 500 else round(level, 1)))
    return out


def test_known_episode(spark):
    closes = [100, 101, 100.5, 101, 99, 81, 80, 79, 80, 83, 84]
    rows = [("A", at(10 * k), float(v)) for k, v in enumerate(closes)] + [("B", at(0), 5.0), ("C", at(0), None)]
    got = daily_fall_episodes(spark.createDataFrame(rows, SCHEMA)).collect()
    # The mark of 101 is last met at the fourth quote; 83 is the first quote 5 % above the low of 79.
    assert [tuple(r) for r in got] == [("A", at(30), at(90))]


@pytest.mark.parametrize("margin", [0.0, 1.0])
def test_episodes_do_not_depend_on_how_a_series_is_cut(spark, margin):
    rows = [r for seed, step in ((1, 0.002), (2, 0.01), (3, 0.004), (4, 0.03)) for r in walk(seed, step)]
    want = []
    for symbol in ("S1", "S2", "S3", "S4"):
        own = [r for r in rows if r[0] == symbol]
        scan = FallScanner(margin=margin)
        scan.feed([r[1] for r in own], [r[2] for r in own])
        want += [(symbol, *e) for e in scan.finish()]
    assert len(want) > 10

    series = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in daily_fall_episodes(series, margin=margin).collect()) == want
    day = F.to_date("quoted_at")
    for stretch in ([day], [F.trunc(day, "week")], [F.trunc(day, "month")], [F.lit(1)]):
        kept = decisive_quotes(series, margin=margin, stretch=stretch).orderBy("symbol", "quoted_at").collect()
        got = []
        for symbol in ("S1", "S2", "S3", "S4"):
            scan = FallScanner(margin=margin)
            own = [r for r in kept if r["symbol"] == symbol]
            scan.feed([r["quoted_at"] for r in own], [r["close"] for r in own])
            got += [(symbol, *e) for e in scan.finish()]
        assert got == want


def test_quiet_quotes_are_left_out_before_the_scan(spark):
    quiet = spark.range(36000).select(
        F.lit("A").alias("symbol"),
        F.timestamp_seconds(F.col("id")).cast("timestamp_ntz").alias("quoted_at"),
        (100 + F.pmod(F.xxhash64("id"), F.lit(200)) / 100).alias("close"),
    )
    assert decisive_quotes(quiet).count() < 36000 / 50
