"""Put daily, monthly and quarterly series on one monthly calendar.

Every window here is partitioned by a series key and ordered by date over
monthly rows, whose count per key is bounded by the calendar (twelve per
year), so no window partition grows with the raw data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.session import by_rows

N_LAGS = 12


def monthly_returns(index_monthly: DataFrame, threshold: float = -0.05, key: str = "symbol") -> DataFrame:
    """Fractional monthly return and a downturn flag (return <= threshold).

    Rows without a pct_change are dropped; returns count rows, so a missing
    month is skipped rather than filled.
    """
    r = F.col("pct_change") / 100.0
    return index_monthly.where(F.col("pct_change").isNotNull()).select(
        key,
        "date",
        "close",
        r.alias("monthly_return"),
        F.when(r <= threshold, 1).otherwise(0).alias("downturn"),
    )


def lag_columns(n_lags: int = N_LAGS) -> list[str]:
    return [f"downturn_lag_{k}m" for k in range(1, n_lags + 1)]


def downturn_lag_features(returns: DataFrame, n_lags: int = N_LAGS, key: str = "symbol") -> DataFrame:
    """Add the downturn flag of each of the previous 1..n_lags rows of the key."""
    w = Window.partitionBy(key).orderBy("date")
    lags = [F.lag("downturn", k).over(w).alias(name) for k, name in enumerate(lag_columns(n_lags), 1)]
    return returns.select("*", *lags)


def log_levels(monthly: DataFrame, key: str = "symbol") -> DataFrame:
    """ln(close) per key and month; null when close <= 0."""
    return monthly.select(
        key, "date", F.when(F.col("close") > 0, F.log(F.col("close"))).alias("log_close")
    )


def trailing_window(monthly: DataFrame, years: int = 10, key: str = "symbol") -> DataFrame:
    """Rows within the trailing ``years`` of each key's own last month, inclusive."""
    last = F.max("date").over(Window.partitionBy(key))
    return (
        monthly.withColumn("_last", last)
        .where(F.col("date") >= F.add_months(F.col("_last"), -12 * years))
        .drop("_last")
    )


def month_spine(months: DataFrame, quarters: DataFrame, key: str = "area_code") -> DataFrame:
    """Distinct months of ``months`` between the first and last quarter of the key.

    ``months``: (key, date); ``quarters``: (key, date). The bounds come from a
    per-key aggregate, joined back on the key (no range join needed).
    """
    bounds = quarters.groupBy(key).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    return (
        months.select(key, "date")
        .join(bounds, key)
        .where(F.col("date").between(F.col("_lo"), F.col("_hi")))
        .select(key, "date")
        .distinct()
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    on: str,
    right_cols: list[str],
    matched_as: str,
) -> DataFrame:
    """Backward, inclusive as-of join: each left row gets the latest right row at or before it.

    Written as one union and one running window per key instead of an
    inequality join: both sides are tagged and sorted together by
    (key, on, side), with right rows first on equal times, and the last
    right row seen so far is carried forward. ``matched_as`` names the
    matched right time column; unmatched rows get nulls.
    """
    payload = F.struct(F.col(on).alias(matched_as), *[F.col(c) for c in right_cols])
    r = right.select(key, on, F.lit(0).alias("_side"), payload.alias("_r"))
    left_cols = [c for c in left.columns if c not in (key, on)]
    left_payload = F.struct(*[F.col(c) for c in left_cols]) if left_cols else F.lit(None)
    l_ = left.select(
        key, on, F.lit(1).alias("_side"), F.lit(None).cast(r.schema["_r"].dataType).alias("_r"),
        left_payload.alias("_l"),
    )
    both = r.withColumn("_l", F.lit(None).cast(l_.schema["_l"].dataType)).unionByName(l_)
    w = (
        Window.partitionBy(key)
        .orderBy(on, "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = both.withColumn("_m", F.last("_r", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    out_left = [F.col(f"_l.{c}").alias(c) for c in left_cols]
    out_right = [F.col(f"_m.{matched_as}").alias(matched_as)] + [F.col(f"_m.{c}").alias(c) for c in right_cols]
    return carried.select(key, on, *out_left, *out_right)


def quarterly_to_monthly(spine: DataFrame, quarters: DataFrame, key: str = "area_code") -> DataFrame:
    """Spread a quarterly annual rate onto the monthly spine, as a monthly amount.

    ``quarters``: (key, date, receipts_bn). Output: key, date, quarter_date,
    receipts_saar, tax_revenue_monthly = receipts_saar / 12.
    """
    q = quarters.select(key, "date", F.col("receipts_bn").alias("receipts_saar"))
    matched = asof_join(spine.select(key, "date"), q, key, "date", ["receipts_saar"], "quarter_date")
    return matched.select(
        key,
        "date",
        "quarter_date",
        "receipts_saar",
        (F.col("receipts_saar") / 12.0).alias("tax_revenue_monthly"),
    )


def combined_panel(
    areas: DataFrame,
    lag_features: DataFrame,
    rates: DataFrame,
    tax_monthly: DataFrame,
    n_lags: int = N_LAGS,
    rows: int = 0,
) -> DataFrame:
    """The monthly panel per area.

    Index rows of the area's symbol (lags already taken), left-joined on date
    with the area's rate and monthly tax revenue; rows without a rate are
    dropped. One row per (area_code, date). ``rows``, the number of index rows
    if known, keeps the joins' tasks small.
    """
    a = areas.select("area_code", F.col("index_symbol").alias("symbol"), F.col("rate_series").alias("series_id"))
    idx = by_rows(lag_features.join(a, "symbol"), rows, "series_id", "date")
    # Millions of monthly rows may shrink to less than the limit for a broadcast, whose hash table then fills every executor.
    r = rates.select("series_id", "date", "rate").hint("merge")
    t = tax_monthly.select("area_code", "date", "tax_revenue_monthly").hint("merge")
    rated = idx.join(r, ["series_id", "date"], "left").where(F.col("rate").isNotNull())
    panel = by_rows(rated, rows, "area_code", "date").join(t, ["area_code", "date"], "left")
    return panel.select(
        "area_code",
        "date",
        F.col("close").alias("index_close"),
        F.col("monthly_return").alias("index_return"),
        "downturn",
        "rate",
        "tax_revenue_monthly",
        *lag_columns(n_lags),
    )


def area_months(areas: DataFrame, returns: DataFrame) -> DataFrame:
    """Months of each area's index returns: (area_code, date)."""
    a = areas.select("area_code", F.col("index_symbol").alias("symbol"))
    return returns.join(a, "symbol").select("area_code", "date")
