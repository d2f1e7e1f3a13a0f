"""Recovery curves, distributed lags, the study of one series, guarded exports and the change log."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlag.operators import events, recovery, regression
from eventlag.operators.align import lag_columns
from eventlag.plans import snapshots
from test_event_study import month, one_event, panel
from test_reports import EVENTS as EVENT_TABLE
from test_reports import FLOOD, FROST, LOCAL


def test_recovery_curve_counts_events_as_long_as_they_are_observed(spark):
    times = [("index", 2, True), ("index", 2, True), ("index", 3, False), ("index", 5, True), ("index", 5, False), ("tax", 4, False)]
    got = recovery.recovery_curve(spark.createDataFrame(times, "series string, month int, recovered boolean")).collect()
    assert sorted(map(tuple, got)) == [("index", 2, 5, 2, pytest.approx(0.6)), ("index", 5, 2, 1, pytest.approx(0.3))]


def test_recovery_is_timed_from_the_peak_or_the_anchor(spark):
    index = [100.0, 70.0, 90.0, 99.0, 100.0, 120.0]
    rate = [4.0, 6.5, 7.0, 7.5, 5.0, 5.0]
    rows = events.with_series(one_event(spark, 0), events.area_series(panel(spark, index=index, rate=rate)))
    # Without months before the anchor there is no baseline, so only the index counts.
    assert [tuple(r)[3:] for r in recovery.recovery_times(rows).collect()] == [("index", 4, True)]
    rows = events.with_series(one_event(spark, 1), events.area_series(panel(spark, index=[*index[:4], 60.0], rate=rate, tax=[9.0] * 3)))
    assert sorted(tuple(r)[3:] for r in recovery.recovery_times(rows).collect()) == [("index", 2, True)]
    later = panel(spark, index=[50.0, 90.0, 60.0, 70.0], rate=[4.0, 4.0, 6.0, 6.5, 7.0, 5.5, 5.0], tax=[100.0, 100.0, 80.0, 90.0, 99.0, 101.0])
    rows = events.with_series(one_event(spark, 1), events.area_series(later))
    assert sorted(tuple(r)[3:] for r in recovery.recovery_times(rows).collect()) == [("index", 2, False), ("tax", 4, True), ("unemp", 5, False)]


def test_recovery_skips_missing_months_and_ends_at_the_last_value(spark):
    index = [100.0, 70.0, None, 99.9999996, None, 100.0]
    rate = [4.0, 4.0, 6.0, 6.5, 7.0, None, 6.0, None]
    # Made-up panel rows: one area has no code, one event comes twice, and one has no trough.
    areas = panel(spark, index=index, rate=rate).unionByName(panel(spark, index=index, area=None))
    cases = one_event(spark, 0).unionByName(one_event(spark, 0)).unionByName(one_event(spark, 1)).unionByName(one_event(spark, 0, area=None))
    cases = cases.unionByName(one_event(spark, 2).withColumn("trough_date", F.lit(None).cast("date")))
    got = recovery.recovery_times(events.with_series(cases, events.area_series(areas))).collect()
    assert sorted(tuple(r)[2:] for r in got) == [
        (month(0), "index", 3, True), (month(0), "index", 3, True), (month(1), "index", 2, True), (month(1), "unemp", 5, False),
    ]


def test_each_series_is_searched_once_for_its_recovery(spark):
    rows = events.with_series(one_event(spark, 1), events.area_series(panel(spark, index=[1.0])))
    plan = recovery.recovery_times(rows)._jdf.queryExecution().optimizedPlan().toString()
    search = next(line for line in plan.splitlines() if "Generate inline" in line)
    # Per series, one search for the recovery and one for the last value.
    assert search.count("filter(series") == 6


def _lagged_panel(spark, n, dependent=False):
    draw = random.Random(3)
    flags = [[draw.random() < 0.3 for _ in range(12)] for _ in range(n)]
    if dependent:
        flags = [[f[0], f[0], *f[2:]] for f in flags]
    rate = np.cumsum([draw.gauss(1 + 2 * f[0] - f[5], 0.5) for f in flags]) + 50
    rows = [("A", month(k), None if k == 7 else float(rate[k]), None, *map(int, flags[k])) for k in range(n)]
    kind = "area_code string, date date, rate double, tax_revenue_monthly double, " + ", ".join(f"{c} int" for c in lag_columns(12))
    return spark.createDataFrame(rows, kind), np.array(flags, float), rate


def test_distributed_lags_equal_a_direct_fit(spark):
    df, flags, rate = _lagged_panel(spark, 150)
    got = {(r["change"], r["lag"]): r for r in regression.distributed_lags(df).collect()}
    assert len(got) == 4 * 13
    use = [k for k in range(1, 150) if k not in (7, 8)]
    x, y = np.c_[np.ones(len(use)), flags[use]], np.diff(rate)[np.array(use) - 1]
    want = np.linalg.lstsq(x, y)[0]
    variance = ((y - x @ want) ** 2).sum() / (len(use) - 13)
    errors = np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))
    assert [got["unemp_abs", k]["n"] for k in range(13)] == [len(use)] * 13
    assert np.allclose([got["unemp_abs", k]["coefficient"] for k in range(13)], want)
    assert np.allclose([got["unemp_abs", k]["std_error"] for k in range(13)], errors)
    assert {(r["n"], r["coefficient"]) for (c, _), r in got.items() if c == "tax_abs"} == {(0, None)}


@pytest.mark.parametrize(("n", "dependent"), [(14, False), (150, True)])
def test_distributed_lags_without_a_single_solution_are_null(spark, n, dependent):
    df, _, _ = _lagged_panel(spark, n, dependent)
    assert {(r["coefficient"], r["std_error"]) for r in regression.distributed_lags(df).collect()} == {(None, None)}


def test_change_log_gives_the_last_snapshot(spark):
    def catalog(*rows):
        return spark.createDataFrame(list(rows), "load_year int, " + EVENT_TABLE.split(", lag int")[0])

    deeper = (*FLOOD[:5], -41.0, *FLOOD[6:])
    views = {2001: [FLOOD, LOCAL], 2003: [deeper, LOCAL], 2004: [deeper, FROST]}
    log = snapshots.change_log(catalog(*[(y, *e) for y, own in views.items() for e in own]), [*views]).collect()
    assert sorted((r["load_year"], r["name"], r["change"], r["index_pct_drop"]) for r in log if r["name"] != LOCAL[1]) == [
        (2001, "flood", "added", -40.0), (2003, "flood", "changed", -41.0), (2004, "frost", "added", -25.5),
    ]
    assert sorted((r["load_year"], r["change"]) for r in log if r["name"] == LOCAL[1]) == [(2001, "added"), (2004, "removed")]


def test_last_snapshot_is_the_catalogue_of_all_rows(spark, small_dir):
    from eventlag.plans.study import Study

    got = snapshots.catalog_snapshots(spark, small_dir, [2015, 2030]).where("load_year = 2030").drop("load_year")
    want = Study(spark, small_dir).catalog
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr) != []


def test_streams_read_folders_and_files_in_any_order(spark, small_dir, tmp_path):
    from eventlag.operators.quotes import clean_quotes, monthly_close
    from eventlag.sources.raw import read_table
    from eventlag.streaming import feeds

    raw = read_table(spark, small_dir, "quotes")
    odd = raw.limit(1).selectExpr("-9223372036854775808 as quote_id", "symbol", "quoted_at", "'1' as close", "volume", "feed", "received_at")
    raw = raw.unionByName(odd.select(*[odd[f.name].cast(f.dataType) for f in raw.schema]))
    folder = str(tmp_path / "quotes.parquet")
    raw.repartition(3, "quote_id").write.parquet(folder)
    want = sorted(map(tuple, monthly_close(clean_quotes(raw)).collect()))
    for _ in range(2):  # the second run starts from the checkpoint and has nothing new
        got = feeds.quotes_monthly_close_stream(
            spark, f"{tmp_path}/quotes.parque[t]", str(tmp_path / "tables"), str(tmp_path / "progress"), max_files_per_trigger=1
        )
        assert sorted(map(tuple, got.collect())) == want != []
