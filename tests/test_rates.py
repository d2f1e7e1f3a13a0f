"""Payloads with dates that don't exist are quarantined and don't stop the job."""

from __future__ import annotations

import datetime as dt

from eventlag.operators import rates

PAYLOADS = "payload_id long, series_id string, fetched_at timestamp_ntz, units string, observations array<struct<date: string, value: string>>"


def test_bad_dates_are_set_aside(spark):
    fetched = dt.datetime(2020, 5, 1)
    rows = [(1, "S", fetched, "percent", [("2020-03-01", "4.1"), ("2020-13-01", "4.2"), (None, "4.3"), ("2020-04-01", ".")]), (2, "S", fetched, None, None)]
    payloads = spark.createDataFrame(rows, PAYLOADS)
    assert [tuple(r) for r in rates.rate_monthly(payloads).collect()] == [("S", dt.date(2020, 3, 1), 4.1)]
    assert sorted((str(r["date"]), r["value"], r["reason"]) for r in rates.observation_rejects(payloads).collect()) == [
        ("2020-13-01", "4.2", "bad_date"), ("None", "4.3", "bad_date"),
    ]
