"""Follow-up studies against answers worked out on small rows."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from eventlag import session
from eventlag.operators import align, events, quotes, studies
from test_event_study import PERIODS, month, one_event, panel


def test_baseline_length_changes_the_response(spark):
    series = panel(spark, rate=[9.0] * 3 + [3.0] * 3 + [6.0], tax=[0.0] * 3 + [2.0] * 3 + [3.0])
    rows = events.with_series(one_event(spark, 5), events.area_series(series))
    got = {r["baseline_months"]: (r["mean_unemp_change"], r["mean_tax_change"], r["n_tax"]) for r in studies.baseline_sensitivity(rows, [2, 5, 1]).collect()}
    assert got == {1: (3.0, 50.0, 1), 2: (3.0, 50.0, 1), 5: (pytest.approx(6 - 33 / 5), pytest.approx(275.0), 1)}


def test_a_steady_trend_is_not_abnormal(spark):
    series = panel(spark, rate=[float(k) for k in range(60)], tax=[100.0] * 60)
    rows = events.with_series(one_event(spark, 30).unionByName(one_event(spark, 20)), events.area_series(series))
    got = studies.abnormal_responses(events.lag_responses(rows), studies.normal_changes(series)).where("response = 'unemp'").collect()
    assert len(got) == 23
    for r in got:
        # The first month has no baseline; the five after it have shorter ones, which lie closer.
        early = [sum(range(t)) / t for t in range(1, 6)]
        n = 60 - r["lag"] - 1
        normal = (sum(t + r["lag"] - b for t, b in enumerate(early, 1)) + (n - 5) * (r["lag"] + 3.5)) / n
        assert (r["n_events"], r["mean_change"]) == (2, r["lag"] + 3.5)
        assert (r["mean_normal"], r["mean_abnormal"]) == (pytest.approx(normal), pytest.approx(r["lag"] + 3.5 - normal))


def test_areas_count_once_per_period(spark):
    seen = panel(spark, [1.0] * 6).unionByName(panel(spark, [1.0] * 6, area="B")).unionByName(panel(spark, [1.0], start=3, area="C"))
    starts = spark.createDataFrame([("A", month(1)), ("A", month(2)), ("B", month(4)), ("B", month(5))], "area_code string, start_date date")
    periods = spark.createDataFrame([(1, "x", month(1), month(4)), (2, "y", month(5), month(9)), (3, "z", month(90), month(91))], PERIODS)
    got = {r["ord"]: tuple(r)[2:] for r in studies.period_overlap(starts, seen, periods).collect()}
    assert got == {
        1: (2, 3, month(1), month(4), 3, pytest.approx(4.5**0.5)),
        2: (1, 2, month(5), month(5), 0, None),
        3: (0, 0, None, None, None, None),
    }


def test_deepest_fall_follows_its_own_peak(spark):
    closes = [(1, 9, 50.0), (1, 10, 100.0), (1, 11, 90.0), (2, 9, 100.0), (2, 10, 60.0), (2, 11, 120.0), (3, 9, 72.0), (3, 10, 72.0), (3, 11, 130.0)]
    rows = [("S", dt.datetime(2000, 1, d, h), c) for d, h, c in closes] + [("S", dt.datetime(2000, 3, 1), 1.0)]
    episodes = spark.createDataFrame([("S", month(0), month(1))], "symbol string, start_date date, end_date date")
    got = studies.quote_drawdowns(spark.createDataFrame(rows, "symbol string, quoted_at timestamp_ntz, close double"), episodes).collect()
    assert [tuple(r)[3:] for r in got] == [(dt.datetime(2000, 1, 1, 10), 100.0, dt.datetime(2000, 1, 2, 10), 60.0, -40.0)]


def test_feed_scorecard(spark):
    at, soon, late = dt.datetime(2000, 1, 30), dt.datetime(2000, 1, 31), dt.datetime(2000, 2, 5)
    rows = [
        (1, "a.ix", at, "N/A", "f", soon), (2, "A.IX", at, "10", "f", soon), (3, " a.ix", at, "10.00", "g", soon),
        (4, "A.IX", at, "11", "f", late), (5, None, at, "11", "f", late), (6, "B.IX", at, "11", "f", late),
    ]
    frame = spark.createDataFrame(rows, "quote_id long, symbol string, quoted_at timestamp_ntz, close string, feed string, received_at timestamp_ntz")
    got = {(r["feed"], r["month"].month): tuple(r)[2:] for r in quotes.feed_quality(frame).collect()}
    assert got == {("f", 1): (2, 1, 0, 0, 0), ("g", 1): (1, 0, 0, 1, 0), ("f", 2): (3, 1, 3, 1, 1)}


def test_panel_tasks_hold_few_rows_however_well_they_compress(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(session, "FEW_ROWS", 1000)
    rows = spark.range(4000).selectExpr("concat('s', id % 80) AS name", "add_months(DATE'2000-01-01', cast(id / 80 AS int)) AS date")
    returns = rows.selectExpr("name AS symbol", "date", "1.0D AS close", "0.0D AS monthly_return", "0 AS downturn")
    areas = rows.selectExpr("name AS area_code", "name AS index_symbol", "name AS rate_series").distinct()
    rates = rows.selectExpr("name AS series_id", "date", "4.0D AS rate")
    taxes = rows.selectExpr("name AS area_code", "date", "5.0D AS tax_revenue_monthly")
    got = align.combined_panel(areas, align.downturn_lag_features(returns), rates, taxes, rows=4000)
    assert got.where("rate = 4 AND tax_revenue_monthly = 5").count() == 4000
    assert max(r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()) < 1000
