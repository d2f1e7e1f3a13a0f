"""The event study's core against answers worked out by hand on small series."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlag.operators import events

PANEL = "area_code string, date date, index_close double, rate double, tax_revenue_monthly double"
EVENTS = "area_code string, name string, peak_date date, anchor_date date, trough_date date, pct_drop double, duration_months int"
PERIODS = "ord int, name string, start_date date, end_date date"


def month(k: int) -> dt.date:
    """The k-th month after January 2000."""
    return dt.date(2000 + k // 12, k % 12 + 1, 1)


def panel(spark, index=(), rate=(), tax=(), start=0, area="A"):
    n = max(len(index), len(rate), len(tax))
    cells = [[*c, *[None] * (n - len(c))] for c in (index, rate, tax)]
    return spark.createDataFrame([(area, month(start + k), *(c[k] for c in cells)) for k in range(n)], PANEL)


def one_event(spark, anchor: int, area="A"):
    return spark.createDataFrame([(area, "slump", month(anchor), month(anchor), month(anchor + 1), -20.0, 1)], EVENTS)


def test_driver_events_are_detected_named_and_backfilled(spark):
    index = [100.0, 110.0, 88.0, 80.0, 84.0, 90.0, 90.0, 81.0, 90.0]
    periods = spark.createDataFrame(
        [(1, "spring", month(1), month(4)), (2, "late dip", month(6), month(8)), (3, "before the data", month(-24), month(-20))], PERIODS
    )
    got = {r["name"]: r for r in events.driver_events(panel(spark, index), periods).collect()}
    assert set(got) == {"spring", "late dip"}
    spring = got["spring"]
    assert (spring["peak_date"], spring["anchor_date"], spring["trough_date"]) == (month(1), month(1), month(3))
    assert (spring["pct_drop"], spring["duration_months"]) == (-27.27, 2)
    # A fall of 10 % is no episode of its own, so the named period brings its own peak and trough.
    dip = got["late dip"]
    assert (dip["peak_date"], dip["trough_date"], dip["pct_drop"]) == (month(6), month(7), -10.0)


def test_episode_that_only_touches_a_named_period_keeps_its_own_name(spark):
    periods = spark.createDataFrame([(1, "next", month(14), month(17))], PERIODS)
    got = events.driver_events(panel(spark, [100.0, 70.0, 75.0], start=12), periods).collect()
    assert [(r["name"], r["anchor_date"]) for r in got if r["peak_date"] == month(12)] == [("Downturn Jan 2001", month(12))]


@pytest.mark.parametrize(("months", "lag"), [(0, 0), (22, 22), (23, None)])
def test_onsets_count_up_to_22_months_after_the_anchor(spark, months, lag):
    rate = [4.0] * (months + 1) + [6.0, 6.5, 7.0, 6.0]
    tax = [100.0] * (months + 1) + [90.0, 95.0]
    rows = events.with_series(one_event(spark, 0), events.area_series(panel(spark, rate=rate, tax=tax))).cache()
    rise, fall = events.first_rise_after(rows).first(), events.first_fall_after(rows).first()
    reached = lag is not None
    assert (rise["lag_months"], fall["lag_months"]) == (lag, lag)
    assert (rise["onset_date"], rise["rate_peak_date"]) == ((month(months), month(months + 3)) if reached else (None, None))
    assert (fall["onset_date"], fall["trough_date"]) == ((month(months), month(months + 1)) if reached else (None, None))


def test_changes_are_measured_from_the_baseline_and_missing_months_give_no_row(spark):
    series = panel(spark, rate=[2.0, None, 4.0, 5.0, 6.0, 0.0, 9.0], tax=[2.0, None, 4.0, 5.0, 6.0, 0.0, None])
    series = series.where(series["date"] != month(5))
    rows = events.build_events(one_event(spark, 3), events.area_series(series)).collect()
    assert sorted((r["lag"], r["unemp_change"], r["tax_change"]) for r in rows) == [(1, 3.0, 100.0), (3, 6.0, None)]
    base = events.baselines(events.with_series(one_event(spark, 3), events.area_series(series))).first()
    assert (base["rate_baseline"], base["tax_baseline"]) == (3.0, 3.0)


def test_lags_end_at_the_horizon(spark):
    rows = events.build_events(one_event(spark, 1), events.area_series(panel(spark, rate=[1.0] * 40)))
    assert sorted(r["lag"] for r in rows.collect()) == list(range(1, 24))
