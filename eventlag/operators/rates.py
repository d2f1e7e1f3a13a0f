"""Fetched rate payloads: flatten, coerce, reject malformed, latest fetch wins.

Each payload carries a series' whole history as an array of (date, value)
text pairs. A payload whose array is null is malformed and rejected; an empty
array is simply empty. Values that are not plain decimal numbers are missing
and never overwrite a value from another fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.functions.columns import plain_decimal


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads without an observations array, with reason 'no_observations'."""
    return payloads.where(F.col("observations").isNull()).select(
        "payload_id", "series_id", "fetched_at", F.lit("no_observations").alias("reason")
    )


def observation_rejects(payloads: DataFrame) -> DataFrame:
    """Observations whose date is missing or no calendar date, with reason 'bad_date'."""
    obs = payloads.select("payload_id", "series_id", "fetched_at", F.inline("observations"))
    return obs.where(F.try_to_date("date", "yyyy-MM-dd").isNull()).withColumn("reason", F.lit("bad_date"))


def flatten_observations(payloads: DataFrame) -> DataFrame:
    """One row per observation element of every well-formed payload, nulls kept.

    Columns: payload_id, series_id, fetched_at, date (parsed yyyy-MM-dd, null when it is no date), value.
    """
    obs = payloads.where(F.col("observations").isNotNull()).select(
        "payload_id", "series_id", "fetched_at", F.explode("observations").alias("o")
    )
    return obs.select(
        "payload_id",
        "series_id",
        "fetched_at",
        F.try_to_date(F.col("o.date"), "yyyy-MM-dd").alias("date"),
        plain_decimal(F.col("o.value")).alias("value"),
    )


def rate_candidates(payloads: DataFrame) -> DataFrame:
    """Non-missing monthly values with the fetch that delivered them."""
    flat = flatten_observations(payloads)
    return flat.where(F.col("value").isNotNull() & F.col("date").isNotNull()).select(
        "series_id",
        F.trunc("date", "month").alias("date"),
        F.col("value").alias("rate"),
        "fetched_at",
        "payload_id",
    )


def latest_rates(candidates: DataFrame) -> DataFrame:
    """One rate per (series_id, date) from the latest (fetched_at, payload_id)."""
    order = F.struct("fetched_at", "payload_id")
    return candidates.groupBy("series_id", "date").agg(
        F.max_by(F.struct("rate", "fetched_at", "payload_id"), order).alias("w")
    ).select("series_id", "date", "w.rate", "w.fetched_at", "w.payload_id")


def rate_monthly(payloads: DataFrame) -> DataFrame:
    """The monthly rate table: series_id, date, rate."""
    return latest_rates(rate_candidates(payloads)).select("series_id", "date", "rate")
