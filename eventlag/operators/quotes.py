"""Raw index quotes: validation, quarantine, first-delivery dedup, month-end close.

A quote is valid when its symbol, trimmed and upper-cased, is not empty and its
close, trimmed, is a plain decimal number. Invalid rows are quarantined with a
reason and never take part in any later step.

Scale notes. One symbol may hold a large share of all quotes (an intraday
feed). Every step here groups by the symbol *and* a time key, so a hot symbol
spreads over many groups, and each aggregation is partial (map-side) before
its shuffle. ``monthly_close`` folds the first-delivery dedup and the
month-end pick into one aggregation: the winner of a month is the valid row
with the greatest ``(quoted_at, -quote_id)``, which is exactly the last
timestamp's first delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions.columns import month_start, normalise_symbol, plain_decimal


def _validated(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        "quote_id",
        F.col("symbol").alias("raw_symbol"),
        normalise_symbol("symbol").alias("symbol"),
        "quoted_at",
        F.col("close").alias("raw_close"),
        plain_decimal("close").alias("close"),
        "received_at",
    )


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Valid quotes, repeats kept: quote_id, normalised symbol, quoted_at, close."""
    v = _validated(quotes)
    return v.where(F.col("symbol").isNotNull() & F.col("close").isNotNull()).select(
        "quote_id", "symbol", "quoted_at", "close"
    )


def quote_rejects(quotes: DataFrame) -> DataFrame:
    """Invalid quotes with their raw symbol and close and the first failed rule."""
    v = _validated(quotes)
    reason = (
        F.when(F.col("symbol").isNull(), F.lit("missing_symbol"))
        .when(F.col("close").isNull(), F.lit("bad_close"))
    )
    return (
        v.select(
            "quote_id",
            F.col("raw_symbol").alias("symbol"),
            F.col("raw_close").alias("close"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def dedup_first_quote(clean: DataFrame) -> DataFrame:
    """One valid quote per (symbol, quoted_at): the smallest quote_id."""
    return clean.groupBy("symbol", "quoted_at").agg(
        F.min("quote_id").alias("quote_id"),
        F.min_by("close", "quote_id").alias("close"),
    )


# One step of the timestamp in the delivery key: 2^64 + 1, room for every
# quote_id (and a null one) between two consecutive microseconds.
_ID_SPAN = 18446744073709551617
# Microsecond stand-in for a null quoted_at, below every representable time.
_NULL_MICROS = -1000000000000000000


def _latest_first_delivery(quoted_at: str, quote_id: str) -> Column:
    """Ordering key: latest timestamp first, then the first delivery (smallest id).

    Orders rows like ``struct(quoted_at, -quote_id)``, nulls lowest, but as one
    DECIMAL(38,0) number: a fixed-width aggregation buffer, so ``max_by`` on it
    runs as a hash aggregate with map-side partial aggregation instead of
    sorting every raw quote.
    """
    # Built from the timestamp's own fields: a difference of timestamps would go through the session's time zone.
    micros = F.expr(
        f"CAST(COALESCE((unix_date(to_date({quoted_at})) * 86400L + hour({quoted_at}) * 3600 + minute({quoted_at}) * 60) * 1000000 "
        f"+ CAST(extract(SECOND FROM {quoted_at}) * 1000000 AS BIGINT), {_NULL_MICROS}) AS DECIMAL(19,0))"
    )
    rank_of_id = F.expr(f"COALESCE(CAST(9223372036854775808 AS DECIMAL(20,0)) - CAST({quote_id} AS DECIMAL(20,0)), 0)")
    return (micros * F.expr(f"CAST({_ID_SPAN} AS DECIMAL(20,0))") + rank_of_id).cast("decimal(38,0)")


def _picks(df: DataFrame, month: Column, eligible: Column | None = None) -> DataFrame:
    """Per symbol and month: the winning quote's close, quoted_at and quote_id."""
    key = _latest_first_delivery("quoted_at", "quote_id")
    if eligible is not None:
        key = F.when(eligible, key)
    keyed = df.select("symbol", month.alias("date"), "close", "quoted_at", "quote_id", key.alias("_k"))
    out = keyed.groupBy("symbol", "date").agg(
        F.max("_k").alias("_k"),
        F.max_by("close", "_k").alias("close"),
        F.max_by("quoted_at", "_k").alias("quoted_at"),
        F.max_by("quote_id", "_k").alias("quote_id"),
    )
    return out.where(F.col("_k").isNotNull()).drop("_k")


def monthly_close(clean: DataFrame, eligible: Column | None = None) -> DataFrame:
    """Last close of each calendar month per symbol.

    ``clean`` holds valid quotes (repeats allowed). The month's close is the
    close of its latest ``quoted_at``; among repeats of that timestamp the
    smallest ``quote_id`` wins. ``eligible`` optionally restricts which rows
    may win (rows failing it are ignored).
    """
    out = _picks(clean, month_start("quoted_at"), eligible)
    return out.select("symbol", "date", "close", F.col("quoted_at").alias("last_quoted_at"))


def close_picks(clean: DataFrame) -> DataFrame:
    """Each symbol-month's winning quote: symbol, date, close, quoted_at, quote_id.

    The same choice as :func:`monthly_close`, keeping the ordering columns so
    that picks from different loads merge with :func:`merge_close_picks`.
    """
    return _picks(clean, month_start("quoted_at"))


def merge_close_picks(picks: DataFrame) -> DataFrame:
    """Merge picks of several loads (repeats allowed) into one per symbol-month."""
    return _picks(picks, F.col("date"))


def with_pct_change(monthly: DataFrame, key: str = "symbol") -> DataFrame:
    """Add pct_change = (close / previous present month's close - 1) * 100.

    Null on a key's first month and where the previous close is 0. Monthly
    rows per key are bounded by the calendar, so the window partition is small.
    """
    w = Window.partitionBy(key).orderBy("date")
    prev = F.lag("close").over(w)
    return monthly.withColumn("pct_change", (F.try_divide(F.col("close"), prev) - 1) * 100)


def index_monthly(quotes: DataFrame) -> DataFrame:
    """The monthly index table: symbol, date, close, pct_change."""
    mc = monthly_close(clean_quotes(quotes))
    return with_pct_change(mc.select("symbol", "date", "close")).select(
        "symbol", "date", "close", "pct_change"
    )


def closes_as_of(quotes: DataFrame, moments: dict[str, dt.datetime]) -> DataFrame:
    """Month-end closes as they stood at several moments, from one aggregation of the raw quotes.

    Quotes count that had arrived before the moment. Returns ``moment`` (its
    name), ``symbol, date, close``.
    """
    valid = _validated(quotes).where(F.col("symbol").isNotNull() & F.col("close").isNotNull())
    keyed = valid.select("symbol", "quoted_at", "received_at", "close", _latest_first_delivery("quoted_at", "quote_id").alias("_k"))
    known = {name: F.when(F.col("received_at") < F.lit(moment).cast("timestamp_ntz"), F.col("_k")) for name, moment in moments.items()}
    closes = keyed.groupBy("symbol", month_start("quoted_at").alias("date")).agg(*[F.max_by("close", k).alias(name) for name, k in known.items()])
    cells = F.array(*[F.struct(F.lit(name).alias("moment"), F.col(f"`{name}`").alias("close")) for name in moments])
    return closes.select("symbol", "date", F.inline(cells)).where("close is not null").select("moment", "symbol", "date", "close")


def late_quote_impact(quotes: DataFrame, max_delay_days: int = 2) -> DataFrame:
    """Month-end closes that change once late quotes are counted.

    A quote is on time when received_at <= quoted_at + ``max_delay_days``.
    Both month-end closes (on-time only, and all) come from one aggregation.
    """
    v = _validated(quotes).where(F.col("symbol").isNotNull() & F.col("close").isNotNull())
    on_time = F.col("received_at") <= F.col("quoted_at") + F.make_dt_interval(F.lit(max_delay_days))
    keyed = v.select(
        "symbol", "quoted_at", "received_at", "close", _latest_first_delivery("quoted_at", "quote_id").alias("_k")
    )
    agg = keyed.groupBy("symbol", month_start("quoted_at").alias("date")).agg(
        F.max_by("close", "_k").alias("final_close"),
        F.max_by("close", F.when(on_time, F.col("_k"))).alias("on_time_close"),
        F.max(F.when(on_time, F.lit(True))).alias("has_on_time"),
    )
    changed = F.col("has_on_time").isNull() | (F.col("on_time_close") != F.col("final_close"))
    return agg.where(changed).select(
        "symbol",
        "date",
        F.when(F.col("has_on_time"), F.col("on_time_close")).alias("on_time_close"),
        "final_close",
    )


def feed_quality(quotes: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Monthly scorecard of each vendor feed, by the month its rows arrived.

    A repeat is a valid row whose symbol and time an earlier id already
    delivered; a correction is a repeat with another level. Rows are compared
    per symbol and time, so a busy symbol spreads over many groups.
    """
    rows = quotes.select(
        "feed", "quote_id", "quoted_at", "received_at", normalise_symbol("symbol").alias("symbol"), plain_decimal("close").alias("close")
    )
    rows = rows.withColumn("valid", F.col("symbol").isNotNull() & F.col("close").isNotNull())
    same = Window.partitionBy("valid", "symbol", "quoted_at").orderBy("quote_id")
    rows = rows.select(
        "feed",
        month_start("received_at").alias("month"),
        "valid",
        (F.col("received_at") > F.col("quoted_at") + F.make_dt_interval(F.lit(late_after_days))).alias("late"),
        (F.col("valid") & (F.row_number().over(same) > 1)).alias("repeat"),
        (F.col("close") != F.first("close").over(same)).alias("differs"),
    )
    return rows.groupBy("feed", "month").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.count_if("late").alias("n_late"),
        F.count_if("repeat").alias("n_repeats"),
        F.count_if(F.col("repeat") & F.col("differs")).alias("n_corrections"),
    )


def active_symbols(clean: DataFrame) -> DataFrame:
    """Distinct symbols with a valid quote in each calendar month.

    Month and symbol pairs are made distinct on the map side already, so what
    is shuffled grows with symbols and months, not with quotes.
    """
    pairs = clean.select(month_start("quoted_at").alias("date"), "symbol").distinct()
    return pairs.groupBy("date").agg(F.count("*").alias("n_symbols"))


__all__ = [
    "active_symbols",
    "clean_quotes",
    "closes_as_of",
    "dedup_first_quote",
    "feed_quality",
    "index_monthly",
    "late_quote_impact",
    "monthly_close",
    "quote_rejects",
    "with_pct_change",
]
