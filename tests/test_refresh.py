"""The incremental store rebuilds events only where monthly values changed, also after a stop halfway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff
from eventlag.plans.refresh import EventStore, changed_keys
from eventlag.sources.raw import Inputs, QUOTES


def test_changed_keys(spark):
    schema = "k string, v double"
    before = spark.createDataFrame([("same", 1.0), ("same", None), ("value", 1.0), ("gone", 1.0), ("twice", 1.0)], schema)
    after = spark.createDataFrame([("same", None), ("same", 1.0), ("value", 2.0), ("new", None), ("twice", 1.0), ("twice", 1.0)], schema)
    assert {r["k"] for r in changed_keys(before, after, "k").collect()} == {"value", "gone", "new", "twice"}
    assert changed_keys(None, after, "k").count() == 4


def test_events_are_rebuilt_only_for_changed_areas(spark, small_dir, tmp_path, monkeypatch):
    raw = Inputs(spark, small_dir)
    areas = raw.areas.orderBy("area_id").limit(3)
    quotes, payloads, receipts = raw.quotes, raw.payloads, raw.receipts
    store = EventStore(spark, str(tmp_path / "store"))
    store.refresh(quotes, payloads, receipts, areas, raw.named_periods)
    first = store.events.current_version()

    # The same rows once more change no monthly value.
    store.refresh(quotes, payloads, receipts, areas, raw.named_periods)
    assert store.events.current_version() == first

    # A made-up crash in the last month of one area's panel; the refresh stops before it has built the events.
    area, last = store.panel.read().groupBy("area_code").agg(F.max("date")).orderBy("area_code").first()
    symbol = areas.where(F.col("area_code") == area).first()["index_symbol"]
    late = dt.datetime(last.year + last.month // 12, last.month % 12 + 1, 1) - dt.timedelta(seconds=1)
    crash = spark.createDataFrame([(-1, symbol, late, "0.5", 1, "x", late)], QUOTES)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store.events, "replace", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.refresh(crash, payloads.limit(0), receipts.limit(0), areas, raw.named_periods)
    assert store.events.current_version() == first

    # The next load holds nothing for that symbol, and still catches up on it.
    got = store.refresh(crash.limit(0), payloads.limit(0), receipts.limit(0), areas, raw.named_periods)
    assert store.events.current_version() > first
    anew = EventStore(spark, str(tmp_path / "anew"))
    want = anew.refresh(quotes.unionByName(crash), payloads, receipts, areas, raw.named_periods)
    assert diff(got.toPandas(), want.toPandas(), want.columns) is None
