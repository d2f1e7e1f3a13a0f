"""Episode detectors against hand-traced cases and a plain-Python reference."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventlag.operators import daily, episodes


def month(i: int) -> dt.date:
    return dt.date(2000 + i // 12, i % 12 + 1, 1)


def merged(eps: list[tuple]) -> list[tuple]:
    out: list[list] = []
    for s, e in eps:
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([s, e])
    return [tuple(x) for x in out]


def fall_reference(values: list[float], fall=-19.0, recovery=5.0, margin=0.0) -> list[tuple]:
    """The fall rules written as a loop over positions."""
    if not values:
        return []
    mark, mark_at, is_open, low, start, eps = values[0], 0, False, None, None, []
    for i, v in enumerate(values[1:], start=1):
        if not is_open:
            if v > mark:
                mark, mark_at = v, i
            elif mark != 0 and abs(v - mark) / mark * 100 <= margin:
                mark_at = i
            elif mark != 0 and (v - mark) / mark * 100 <= fall:
                is_open, start, low = True, mark_at, v
        else:
            low = min(low, v)
            if low != 0 and (v - low) / low * 100 >= recovery:
                eps.append((start, i))
                is_open, mark, mark_at = False, v, i
    if is_open:
        eps.append((start, len(values) - 1))
    return merged(eps)


def rise_reference(values: list[float], rise=2.0, recovery=1.0, margin=0.0, confirm=3) -> list[tuple]:
    """The rise rules written as a loop over positions."""
    if not values:
        return []
    mark, mark_at, is_open, high, start, n, eps = values[0], 0, False, None, None, 0, []
    for i, v in enumerate(values[1:], start=1):
        if not is_open:
            down = v < mark
            flat = not down and abs(v - mark) <= margin
            rising = not down and not flat and v - mark >= rise
            if down:
                mark, mark_at = v, i
            elif flat:
                mark_at = i
            if rising:
                n += 1
                if n >= confirm:
                    is_open, start, high = True, mark_at, v
            else:
                n = 0
        else:
            high = max(high, v)
            if high - v >= recovery:
                eps.append((start, i))
                is_open, mark, mark_at, n = False, v, i, 0
    if is_open:
        eps.append((start, len(values) - 1))
    return merged(eps)


def series_frame(spark, series: dict[str, list[float]]):
    rows = [(k, month(i), float(v)) for k, vals in series.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "k string, date date, value double")


def detected(df, keys=("k",)) -> dict[str, list[tuple]]:
    out: dict[str, list[tuple]] = {}
    for r in df.collect():
        out.setdefault(r["k"], []).append((r["start_date"], r["end_date"]))
    return {k: sorted(v) for k, v in out.items()}


def as_months(eps: list[tuple]) -> list[tuple]:
    return [(month(s), month(e)) for s, e in eps]


FALL_CASES = {
    "recovery_exactly_5": ([100, 110, 88, 80, 84, 90], [(1, 4)]),
    "fall_exactly_19_open": ([100, 81], [(0, 1)]),
    "too_shallow": ([100, 82, 100], []),
    "tied_peaks": ([100, 100, 100, 70, 80], [(2, 4)]),
    "touching_merge": ([100, 80, 90, 70, 77], [(0, 4)]),
    "peak_resets": ([100, 50, 55, 60, 48, 52], [(0, 2), (3, 5)]),
}

RISE_CASES = {
    "tied_troughs": ([4, 4, 6, 6.5, 7, 6], [(1, 5)]),
    "confirmation_resets": ([4, 6, 6, 5, 6, 6], []),
    "peak_before_confirmation": ([4, 9, 8, 7, 6.5, 6], [(0, 5)]),
    "float_boundary": ([3.6, 5.6, 5.6, 5.6], []),
    "still_open": ([4, 6, 6, 6], [(0, 3)]),
}


def test_fall_hand_traced(spark):
    df = series_frame(spark, {k: v for k, (v, _) in FALL_CASES.items()})
    got = detected(episodes.fall_episodes(df, ["k"], value_col="value"))
    for name, (values, want) in FALL_CASES.items():
        assert fall_reference(values) == want, name
        assert got.get(name, []) == as_months(want), name


def test_fall_margin_moves_date_not_value(spark):
    df = series_frame(spark, {"a": [100, 99, 98.5, 92, 97]})
    got = detected(episodes.fall_episodes(df, ["k"], value_col="value", fall=-7.5, margin=1.6))
    assert got["a"] == as_months([(2, 4)])


def test_rise_hand_traced(spark):
    df = series_frame(spark, {k: v for k, (v, _) in RISE_CASES.items()})
    got = detected(episodes.rise_episodes(df, ["k"], value_col="value"))
    for name, (values, want) in RISE_CASES.items():
        assert rise_reference(values) == want, name
        assert got.get(name, []) == as_months(want), name


def random_walks(seed: int, n_keys: int, length: int, step: float, start: float) -> dict[str, list[float]]:
    rng = random.Random(seed)
    out = {}
    for k in range(n_keys):
        v, vals = start, []
        for _ in range(rng.randint(1, length)):
            v = max(0.5, v * (1 + rng.uniform(-step, step)))
            vals.append(round(v, 2))
        out[f"s{k}"] = vals
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fall_matches_reference_on_random_walks(spark, seed):
    series = random_walks(seed, 40, 120, 0.12, 100.0)
    got = detected(episodes.fall_episodes(series_frame(spark, series), ["k"], value_col="value"))
    for k, vals in series.items():
        assert got.get(k, []) == as_months(fall_reference(vals)), k


@pytest.mark.parametrize("seed", [4, 5])
def test_rise_matches_reference_on_random_walks(spark, seed):
    rng = random.Random(seed)
    series = {f"r{k}": [round(rng.uniform(3, 10), 1) for _ in range(rng.randint(1, 80))] for k in range(40)}
    got = detected(episodes.rise_episodes(series_frame(spark, series), ["k"], value_col="value"))
    for k, vals in series.items():
        assert got.get(k, []) == as_months(rise_reference(vals)), k


def test_nulls_are_skipped(spark):
    rows = [("a", month(0), 100.0), ("a", month(1), None), ("a", month(2), 80.0), ("a", month(3), 90.0)]
    df = spark.createDataFrame(rows, "k string, date date, value double")
    got = detected(episodes.fall_episodes(df, ["k"], value_col="value"))
    assert got["a"] == [(month(0), month(3))]


def test_episode_counts_match_per_threshold_runs(spark):
    series = random_walks(7, 20, 100, 0.12, 100.0)
    df = series_frame(spark, series)
    counts = {(r["k"], r["fall_threshold"]): r["n_episodes"]
              for r in episodes.episode_counts(df, ["k"], "date", "value", [-10.0, -19.0, -30.0]).collect()}
    for k, vals in series.items():
        for th in (-10.0, -19.0, -30.0):
            assert counts[(k, th)] == len(fall_reference(vals, fall=th)), (k, th)


def test_extremes_are_earliest_trough(spark):
    df = series_frame(spark, {"a": [100, 70, 70, 90, 100, 60, 65, 80]})
    rows = episodes.episodes_with_extremes(df, ["k"], "date", "value", "down").orderBy("start_date").collect()
    assert [(r["extreme_date"], r["extreme_value"]) for r in rows] == [(month(1), 70.0), (month(5), 60.0)]


def test_daily_scanner_matches_reference(spark):
    series = random_walks(11, 30, 400, 0.1, 50.0)
    rows = [
        (k, dt.datetime(2020, 1, 1) + dt.timedelta(hours=7 * i), float(v))
        for k, vals in series.items()
        for i, v in enumerate(vals)
    ]
    df = spark.createDataFrame(rows, "symbol string, quoted_at timestamp_ntz, close double")
    got: dict[str, list[tuple]] = {}
    for r in daily.daily_fall_episodes(df).collect():
        got.setdefault(r["symbol"], []).append((r["start_at"], r["end_at"]))
    for k, vals in series.items():
        want = [
            (dt.datetime(2020, 1, 1) + dt.timedelta(hours=7 * s), dt.datetime(2020, 1, 1) + dt.timedelta(hours=7 * e))
            for s, e in fall_reference(vals)
        ]
        assert sorted(got.get(k, [])) == want, k


def test_merge_intervals_matches_reference(spark):
    rng = random.Random(3)
    rows = []
    for g in ("x", "y", "z"):
        for _ in range(60):
            s = rng.randint(0, 300)
            rows.append((g, s, s + rng.randint(0, 12)))
    df = spark.createDataFrame(rows, "g string, start_date int, end_date int")
    got = sorted((r["g"], r["start_date"], r["end_date"], r["n_merged"])
                 for r in episodes.merge_intervals(df, ["g"]).collect())
    want = []
    for g in ("x", "y", "z"):
        cur = None
        for s, e in sorted((s, e) for gg, s, e in rows if gg == g):
            if cur and s <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    want.append((g, *cur))
                cur = [s, e, 1]
        want.append((g, *cur))
    assert got == sorted(want)


def test_empty_series_gives_no_episodes(spark):
    df = spark.createDataFrame([], "k string, date date, value double")
    assert episodes.fall_episodes(df, ["k"], value_col="value").count() == 0
    assert episodes.rise_episodes(df.where(F.lit(False)), ["k"], value_col="value").count() == 0
