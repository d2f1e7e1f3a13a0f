"""Statistics: t-test p-values, correlations and per-lag event statistics."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from eventlag.functions.stats import correlation_p, one_sample_t_p, t_two_sided_p
from eventlag.operators import correlation, stats


def t_p_by_integration(t: float, df: int) -> float:
    """Two-sided p of Student's t by integrating its density on a fine grid."""
    t = abs(t)
    if t == 0:
        return 1.0
    logc = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    x = np.linspace(0.0, t, 200_001)
    y = np.exp(logc - (df + 1) / 2 * np.log1p(x * x / df))
    inner = float(np.sum((y[1:] + y[:-1]) / 2) * (x[1] - x[0]))
    return max(0.0, 1.0 - 2.0 * inner)


# Per-lag means, sample sds and p-values of nine events, computed from an existing table of their responses.
KNOWN = [
    (-0.285185, 0.526746, 9, 0.1430),
    (0.914815, 3.894168, 9, 0.5010),
    (0.192593, 1.360507, 9, 0.6823),
    (1.203704, 2.157590, 9, 0.1327),
    (5.006186, 5.213795, 9, 0.0205),
    (4.985109, 7.250104, 9, 0.0730),
    (7.934907, 9.164427, 9, 0.0317),
    (7.729498, 22.669166, 9, 0.3363),
]


def test_one_sample_t_known_values(spark):
    df = spark.createDataFrame(KNOWN, "mean double, sd double, n long, want double")
    for r in df.select("want", one_sample_t_p("mean", "sd", "n").alias("p")).collect():
        assert r["p"] == pytest.approx(r["want"], abs=1e-4)


def test_t_p_matches_integration(spark):
    rng = random.Random(5)
    rows = [(rng.uniform(-6, 6), rng.randint(1, 60)) for _ in range(60)] + [(0.0, 3), (1e-9, 1), (40.0, 2)]
    df = spark.createDataFrame(rows, "t double, df int")
    for r in df.select("t", "df", t_two_sided_p("t", "df").alias("p")).collect():
        assert r["p"] == pytest.approx(t_p_by_integration(r["t"], r["df"]), abs=2e-6)


def test_t_edge_cases(spark):
    rows = [(1.0, 0.0, 5), (0.0, 0.0, 5), (1.0, 2.0, 1), (None, 1.0, 4), (1.0, 1.0, None)]
    got = [r["p"] for r in spark.createDataFrame(rows, "mean double, sd double, n long")
           .select(one_sample_t_p("mean", "sd", "n").alias("p")).collect()]
    assert got == [0.0, None, None, None, None]


def test_correlation_p(spark):
    rows = [(0.5, 10), (-0.3, 40), (0.99, 5), (1.0, 8), (0.2, 2), (None, 10)]
    got = spark.createDataFrame(rows, "r double, n long").select(correlation_p("r", "n").alias("p")).collect()
    for (r, n), row in zip(rows, got):
        if r is None or n <= 2:
            assert row["p"] is None
        elif abs(r) >= 1:
            assert row["p"] == 0.0
        else:
            t = r * math.sqrt((n - 2) / (1 - r * r))
            assert row["p"] == pytest.approx(round(t_p_by_integration(t, n - 2), 4), abs=1e-4)


def panel_rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for area in ("A", "B", "C"):
        for i in range(rng.randint(1, 40)):
            date = dt.date(2000 + i // 12, i % 12 + 1, 1)
            rate = None if rng.random() < 0.1 else round(rng.uniform(3, 9), 1)
            tax = None if rng.random() < 0.1 else round(rng.uniform(50, 150), 2)
            flags = [None if rng.random() < 0.05 else rng.randint(0, 1) for _ in range(2)]
            rows.append((area, date, rate, tax, *flags))
    return rows


def test_lagged_correlation_matches_numpy(spark):
    rows = panel_rows(2)
    schema = "area_code string, date date, rate double, tax_revenue_monthly double, downturn_lag_1m int, downturn_lag_2m int"
    got = {(r["area_code"], r["lag"]): r
           for r in correlation.correlation_by_lag(spark.createDataFrame(rows, schema), n_lags=2).collect()}
    pdf = pd.DataFrame(rows, columns=["area_code", "date", "rate", "tax", "l1", "l2"]).sort_values(["area_code", "date"])
    for area, g in pdf.groupby("area_code"):
        changes = {
            "unemp_abs": g["rate"].diff(),
            "tax_abs": g["tax"].diff(),
            "tax_pct": g["tax"].diff() / g["tax"].shift() * 100,
        }
        for k in (1, 2):
            flag = g[f"l{k}"].astype(float)
            for name, y in changes.items():
                ok = flag.notna() & y.notna()
                x, yy = flag[ok].to_numpy(), y[ok].to_numpy()
                row = got[(area, k)]
                assert row[f"n_{name}"] == int(ok.sum())
                if len(x) < 2 or x.std() == 0 or yy.std() == 0:
                    assert row[f"r_{name}"] is None
                else:
                    assert row[f"r_{name}"] == pytest.approx(float(np.corrcoef(x, yy)[0, 1]), abs=1e-9)
                on = y[(g[f"l{k}"] == 1) & y.notna()]
                want_mean = float(on.mean()) if len(on) else None
                assert row[f"m_{name}"] == (pytest.approx(want_mean, abs=1e-9) if want_mean is not None else None)


def test_event_study_stats_match_pandas(spark):
    rng = random.Random(9)
    rows = [
        (rng.choice("XYZ"), rng.randint(1, 23),
         None if rng.random() < 0.2 else rng.uniform(-2, 3),
         None if rng.random() < 0.2 else rng.uniform(-20, 30))
        for _ in range(600)
    ]
    df = spark.createDataFrame(rows, "area_code string, lag int, unemp_change double, tax_change double")
    got = {(r["area_code"], r["lag"]): r for r in stats.with_ttests(stats.event_study_stats(df)).collect()}
    pdf = pd.DataFrame(rows, columns=["area_code", "lag", "unemp_change", "tax_change"])
    for (area, lag), g in pdf.groupby(["area_code", "lag"]):
        row = got[(area, lag)]
        for r in ("unemp", "tax"):
            v = g[f"{r}_change"].dropna()
            assert row[f"n_{r}"] == len(v)
            if len(v):
                assert row[f"avg_{r}_change"] == pytest.approx(v.mean(), abs=1e-9)
            if len(v) > 1:
                sd = v.std(ddof=1)
                assert row[f"std_{r}_change"] == pytest.approx(sd, abs=1e-9)
                t = v.mean() / (sd / math.sqrt(len(v)))
                assert row[f"p_{r}"] == pytest.approx(round(t_p_by_integration(t, len(v) - 1), 4), abs=1e-4)
            else:
                assert row[f"p_{r}"] is None


def test_p_value_of_very_large_samples(spark):
    rows = spark.createDataFrame([(1.959964, 20_000_000), (2.575829, 20_000_000), (0.0, 20_000_000), (50.0, 20_000_000)], "t double, df long")
    got = [r[0] for r in rows.select(t_two_sided_p("t", "df")).collect()]
    assert got == pytest.approx([0.05, 0.01, 1.0, 0.0], abs=1e-6)


def test_p_value_is_continuous_where_the_method_changes(spark):
    rows = spark.createDataFrame([(2.0, 1000), (2.0, 1001)], "t double, df long").select(t_two_sided_p("t", "df")).collect()
    assert 0 < rows[0][0] - rows[1][0] < 1e-6
