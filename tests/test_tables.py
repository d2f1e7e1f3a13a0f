"""Versioned tables: upsert keeps unmatched rows, replaces matched ones, and versions are immutable."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from eventlag.sources.tables import ConcurrentWrite, VersionedTable


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_matching_keys(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "rates")
    t = VersionedTable(spark, root)
    assert t.read() is None
    schema = "date date, rate double"
    t.upsert(spark.createDataFrame([(dt.date(2001, 1, 1), 1.0), (dt.date(2001, 2, 1), 2.0)], schema), ["date"])
    first = t.current_version()
    out = t.upsert(spark.createDataFrame([(dt.date(2001, 2, 1), 3.0), (dt.date(2001, 3, 1), 4.0)], schema), ["date"])
    assert rows(out) == [(dt.date(2001, 1, 1), 1.0), (dt.date(2001, 2, 1), 3.0), (dt.date(2001, 3, 1), 4.0)]
    assert t.current_version() > first
    # The earlier version stays readable and unchanged.
    old = spark.read.parquet(f"{root}/data/{first}")
    assert rows(old) == [(dt.date(2001, 1, 1), 1.0), (dt.date(2001, 2, 1), 2.0)]


def test_failed_write_keeps_current_version(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    t = VersionedTable(spark, root)
    t.replace(spark.createDataFrame([(1, "a")], "k int, v string"))
    before = t.current_version()
    bad = spark.createDataFrame([(1, "x")], "k int, v string").selectExpr("k", "raise_error('stop') AS v")
    with pytest.raises(Exception):
        t.replace(bad)
    assert t.current_version() == before
    assert rows(t.read()) == [(1, "a")]


def test_upsert_is_idempotent(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "u")
    t = VersionedTable(spark, root)
    new = spark.createDataFrame([("A", 1, 5.0), ("B", 2, 6.0)], "s string, m int, x double")
    t.upsert(new, ["s", "m"])
    once = rows(t.read())
    t.upsert(new, ["s", "m"])
    assert rows(t.read()) == once


def test_write_that_would_lose_another_writers_rows_fails(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.replace(spark.range(1))
    seen = table.current_version()
    table.replace(spark.range(2))
    with pytest.raises(ConcurrentWrite):
        table.replace(spark.range(3), follows=seen)
    assert table.read().count() == 2
