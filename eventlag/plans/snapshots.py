"""The event catalogue as it stood after each year's arrivals, and what changed.

All years are studied at once: areas, index symbols and rate series get the
year as a prefix, which makes each year's view of an area a series of its own.
The raw quotes are read once, and only monthly values are repeated by year.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlag.operators import quotes, rates
from eventlag.operators.events import EVENT_COLUMNS, EVENT_KEY
from eventlag.plans.study import Study

MARK = "|"


def _named(year: Column | str, name: str) -> Column:
    return F.concat_ws(MARK, year, F.col(name)).alias(name)


def _by_year(df: DataFrame, years: list[int], arrived: str | None, *names: str) -> DataFrame:
    """Each row once for every year by whose end it had arrived, with the year before its names."""
    kept = F.array(*map(F.lit, years))
    if arrived is not None:
        kept = F.filter(kept, lambda y: F.year(arrived) <= y)
    repeated = df.withColumn("_year", F.explode(kept))
    return repeated.select(*[_named("_year", c) if c in names else F.col(c) for c in df.columns])


def catalog_snapshots(spark: SparkSession, data_dir: str, years: list[int]) -> DataFrame:
    """The event catalogue of each year's end, with ``load_year``."""
    study = Study(spark, data_dir)
    raw = study.inputs
    closes = quotes.closes_as_of(raw.quotes, {str(y): dt.datetime(y + 1, 1, 1) for y in years})
    study.monthly_close = closes.select(_named("moment", "symbol"), "date", "close")
    study.rate_candidates = _by_year(rates.rate_candidates(raw.payloads), years, "fetched_at", "series_id")
    study.inputs = SimpleNamespace(
        areas=_by_year(raw.areas, years, None, "area_code", "index_symbol", "rate_series"),
        receipts=_by_year(raw.receipts, years, "loaded_at", "area_code"),
        named_periods=raw.named_periods,
    )
    where = F.instr("area_code", MARK)
    return study.catalog.select(
        F.substring("area_code", F.lit(1), where - 1).cast("int").alias("load_year"),
        F.expr(f"substring(area_code, instr(area_code, '{MARK}') + 1)").alias("area_code"),
        *EVENT_COLUMNS[1:],
    )


def change_log(snapshots: DataFrame, years: list[int]) -> DataFrame:
    """Events that each year added, changed or removed against the year before it in ``years``."""
    following = F.create_map(*[F.lit(y) for pair in zip(years, years[1:], strict=False) for y in pair]) if len(years) > 1 else None
    values = F.struct(*[c for c in EVENT_COLUMNS if c not in EVENT_KEY])
    now = snapshots.select("load_year", *EVENT_KEY, values.alias("now"))
    next_year = F.lit(None).cast("int") if following is None else F.try_element_at(following, F.col("load_year"))
    before = snapshots.select(next_year.alias("load_year"), *EVENT_KEY, values.alias("before")).where("load_year is not null")
    change = (
        F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").when(~F.col("now").eqNullSafe(F.col("before")), "changed")
    )
    return (
        now.join(before, ["load_year", *EVENT_KEY], "full")
        .withColumn("change", change)
        .where("change is not null")
        .select("load_year", *EVENT_KEY, "change", "now.index_pct_drop", "now.unemp_lag_months", "now.tax_lag_months")
    )
