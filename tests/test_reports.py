"""Report operators on a hand-made event table with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlag.operators import correlation, quality, reports, stats
from eventlag.operators.events import BUILD_EVENTS_COLUMNS

EVENTS = (
    "area_code string, name string, peak_date date, index_start date, index_trough date, index_pct_drop double, index_duration int, "
    "unemp_event_start date, unemp_peak_date date, unemp_lag_months int, tax_event_start date, tax_trough_date date, tax_lag_months int, "
    "lag int, unemp_change double, tax_change double"
)


def day(year, month):
    return dt.date(year, month, 1)


FLOOD = ("A", "flood", day(2001, 1), day(2001, 2), day(2001, 5), -40.0, 4, day(2001, 5), day(2001, 9), 3, None, None, None)
FROST = ("A", "frost", day(2005, 1), day(2005, 1), day(2005, 3), -25.5, 2, day(2005, 2), day(2005, 4), 1, day(2005, 7), day(2005, 8), 6)
LOCAL = ("B", "Downturn Jan 2005", day(2005, 1), day(2005, 1), day(2005, 2), None, 1, None, None, None, None, None, None)


@pytest.fixture(scope="module")
def table(spark):
    rows = [(*FLOOD, 1, 1.0, -2.0), (*FLOOD, 2, 3.0, None), (*FROST, 1, 2.0, -4.0), (*LOCAL, 3, None, 5.0)]
    df = spark.createDataFrame(rows, EVENTS)
    assert df.columns == BUILD_EVENTS_COLUMNS
    return df.cache()


@pytest.fixture(scope="module")
def periods(spark):
    return spark.createDataFrame([(1, "flood", day(2001, 1), day(2001, 6)), (2, "frost", day(2005, 1), day(2005, 2))], "ord int, name string, start_date date, end_date date")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_catalogue_has_one_row_per_event(table):
    assert rows(reports.event_catalog(table)) == sorted([FLOOD, FROST, LOCAL], key=repr)


def test_catalogue_report_ranks_from_the_deepest_drop(table):
    got = reports.catalog_report(reports.event_catalog(table))
    assert rows(got, "area_code", "rank", "name", "start_month", "trough_month", "tax_start_month") == [
        ("A", 1, "flood", "2001-02", "2001-05", None), ("A", 2, "frost", "2005-01", "2005-03", "2005-07"),
        ("B", 1, "Downturn Jan 2005", "2005-01", "2005-02", None),
    ]


def test_top_downturns_are_cut_per_area(table):
    got = reports.top_downturns(reports.event_catalog(table), k=1)
    assert rows(got, "area_code", "rank", "label") == [("A", 1, "2001-02 flood"), ("B", 1, "2005-01 Downturn Jan 2005")]


def test_events_with_an_onset_are_ordered_by_its_lag(table):
    got = reports.lag_vs_magnitude(reports.event_catalog(table))
    assert rows(got, "response", "rank", "name", "lag_months", "abs_drop", "start_year") == [
        ("tax", 1, "frost", 6, 25.5, 2005), ("unemp", 1, "frost", 1, 25.5, 2005), ("unemp", 2, "flood", 3, 40.0, 2001),
    ]


def test_events_are_ordered_by_time_and_by_observed_lags(table):
    got = reports.order_events(table)
    assert rows(got, "name", "n_lags", "time_rank", "lag_count_rank") == [("Downturn Jan 2005", 1, 1, 1), ("flood", 2, 1, 1), ("frost", 1, 2, 2)]


def test_window_around_an_event_skips_missing_months(spark, table):
    panel = spark.createDataFrame(
        [("A", day(2000, 12), 1.0, 2.0, 3.0), ("A", day(2001, 2), 4.0, None, 6.0), ("B", day(2001, 2), 0.0, 0.0, 0.0)],
        "area_code string, date date, index_close double, rate double, tax_revenue_monthly double",
    )
    got = reports.event_window(reports.event_catalog(table), panel, before=2, after=1)
    assert rows(got, "name", "offset", "index_close", "rate") == [("flood", -2, 1.0, 2.0), ("flood", 0, 4.0, None)]


def test_lag_grid_fills_the_lags_of_the_area(table):
    got = reports.event_lag_grid(table)
    assert rows(got, "name", "lag", "unemp_change") == [
        ("Downturn Jan 2005", 3, None), ("flood", 1, 1.0), ("flood", 2, 3.0), ("frost", 1, 2.0), ("frost", 2, None),
    ]


def test_named_events_and_their_mean_curve(table, periods):
    named = stats.select_named(table, periods)
    assert {r["name"] for r in named.collect()} == {"flood", "frost"}
    assert rows(stats.mean_response_curve(named)) == [(1, 1.5, -3.0, 2), (2, 3.0, None, 1)]


def test_onset_lags_are_counted_over_all_events(table):
    got = stats.onset_lag_distribution(reports.event_catalog(table), by=())
    assert rows(got) == [("tax", 3, 1, 6.0, 6, 6), ("unemp", 3, 2, 2.0, 1, 3)]


def test_headline_takes_the_first_of_equal_peaks(spark):
    lags = [(1, -1.0, 0.5, None, None), (2, 4.0, 0.01, None, None), (3, 4.0, 0.04, -2.0, 0.03), (4, None, None, -3.0, 0.5)]
    df = spark.createDataFrame(lags, "lag int, avg_unemp_change double, p_unemp double, avg_tax_change double, p_tax double")
    got = {r["response"]: tuple(r)[1:] for r in stats.response_headline(df, by=()).collect()}
    assert got == {"unemp": (2, 4.0, 2, 1, [2, 3]), "tax": (3, -2.0, None, 3, [3])}


def test_strongest_lag_goes_by_size_not_sign(spark):
    cells = [("A", 1, "tax_abs", 0.5, 1.0), ("A", 2, "tax_abs", -0.7, None), ("A", 3, "tax_abs", 0.7, -1.0), ("A", 4, "tax_abs", None, 0.5)]
    df = spark.createDataFrame(cells, "area_code string, lag int, change string, r double, avg_change double")
    assert rows(correlation.strongest_lag(df)) == [("A", "tax_abs", 2, -0.7, 1, 1.0)]


def test_null_counts_and_contracts(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", 2.0), (None, "b", 3.0)], "k int, l string, v double")
    assert rows(quality.null_counts(df, "t")) == [("t", "k", 1), ("t", "l", 0), ("t", "v", 1)]
    report = quality.contract_report(df, "t", ["k", "l"], ["v"])
    assert rows(report) == [("t", 3, 2, 1, False)]
    with pytest.raises(quality.ContractViolation, match="t"):
        quality.enforce(report)
    quality.enforce(quality.contract_report(df.where("v = 2"), "t", ["k", "l"], ["v"]))
    assert rows(quality.contract_report(df.limit(0), "t", ["k"])) == [("t", 0, 0, 0, False)]
