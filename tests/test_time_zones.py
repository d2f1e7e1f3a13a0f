"""Zone-less timestamps mean the same in every session time zone."""

from __future__ import annotations

import pytest

from eventlag.operators import quality, quotes


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def clock_change_quotes(spark):
    """Two quotes around the hour that clocks in Berlin skip."""
    return spark.sql("""
        select * from values
            (1L, 'AB.IX', timestamp_ntz'2019-03-31 02:50:00', 10.0D), (2L, 'AB.IX', timestamp_ntz'2019-03-31 03:10:00.25', 20.0D),
            (3L, 'AB.IX', timestamp_ntz'2019-03-31 02:50:00', 11.0D) as t(quote_id, symbol, quoted_at, close)
    """)


def test_latest_quote_of_the_month_wins(spark, zone):
    assert quotes.monthly_close(clock_change_quotes(spark)).first()["close"] == 20.0


def test_key_text_shows_the_time_as_stored(spark, zone):
    rows = quality.repeated_keys(clock_change_quotes(spark), "keys", ["symbol", "quoted_at"]).collect()
    assert [r["key_value"] for r in rows] == ["AB.IX|2019-03-31 02:50:00.000000"]
