"""Follow-up studies: how robust, how unusual and how widespread the measured responses are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions.columns import month_start, months_between_calendar
from eventlag.functions.stats import one_sample_t_p
from eventlag.operators import events


def _month_number(c: Column | str) -> Column:
    return F.year(c) * 12 + F.month(c)


def _months(start: str, end: str) -> Column:
    return F.explode(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month")))


def baseline_sensitivity(events_series: DataFrame, months: Sequence[int]) -> DataFrame:
    """Mean response per lag over all events, for several lengths of the pre-event baseline."""
    each = events_series.withColumn("baseline_months", F.explode(F.array(*map(F.lit, months))))
    changes = events.lag_responses(each, months=F.col("baseline_months"), keep=["baseline_months"])
    return changes.groupBy("baseline_months", "lag").agg(
        F.avg("unemp_change").alias("mean_unemp_change"),
        F.count("unemp_change").alias("n_unemp"),
        F.avg("tax_change").alias("mean_tax_change"),
        F.count("tax_change").alias("n_tax"),
    )


def normal_changes(panel: DataFrame, horizon: int = events.HORIZON, months: int = events.BASELINE_MONTHS) -> DataFrame:
    """Per area and lag: the mean change of each response over all months, as if each were an event's anchor."""
    rows = panel.select("area_code", _month_number("date").alias("month"), "rate", F.col("tax_revenue_monthly").alias("tax"))
    before = Window.partitionBy("area_code").orderBy("month").rangeBetween(-months, -1)
    anchors = rows.select(
        "area_code", F.avg("rate").over(before).alias("rate_base"), F.avg("tax").over(before).alias("tax_base"), F.col("month").alias("anchor")
    )
    later = anchors.withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("month", F.col("anchor") + F.col("lag"))
    return (
        later.join(rows, ["area_code", "month"])
        .groupBy("area_code", "lag")
        .agg(
            F.avg(F.col("rate") - F.col("rate_base")).alias("unemp_normal"),
            F.avg(F.when(F.col("tax_base") > 0, (F.col("tax") - F.col("tax_base")) / F.col("tax_base") * 100)).alias("tax_normal"),
        )
    )


def abnormal_responses(changes: DataFrame, normal: DataFrame) -> DataFrame:
    """Per response and lag: how far changes after events exceed the area's normal change."""
    cells = F.array(
        *[F.struct(F.lit(r).alias("response"), F.col(f"{r}_change").alias("change"), F.col(f"{r}_normal").alias("normal")) for r in ("unemp", "tax")]
    )
    each = changes.join(normal, ["area_code", "lag"]).select("lag", F.inline(cells)).where("change is not null and normal is not null")
    pooled = each.groupBy("response", "lag").agg(
        F.count("*").alias("n_events"),
        F.avg("change").alias("mean_change"),
        F.avg("normal").alias("mean_normal"),
        F.avg(F.col("change") - F.col("normal")).alias("mean_abnormal"),
        F.stddev_samp(F.col("change") - F.col("normal")).alias("sd"),
    )
    return pooled.withColumn("p", one_sample_t_p("mean_abnormal", "sd", "n_events")).drop("sd")


def period_overlap(episodes: DataFrame, panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Per named period: areas whose index began to fall inside it, and how far apart they began.

    ``episodes`` has ``area_code, start_date``. An area counts once, with its
    earliest start in the period.
    """
    spans = periods.select("ord", "start_date", "end_date", _months("start_date", "end_date").alias("month"))
    dated = panel.select("area_code", F.col("date").alias("seen"), F.lit(None).cast("date").alias("anchor")).unionByName(
        episodes.select("area_code", F.col("start_date").alias("seen"), F.col("start_date").alias("anchor"))
    )
    areas = (
        dated.withColumn("month", F.trunc("seen", "month"))
        .join(spans, "month")
        .where("seen between start_date and end_date")
        .groupBy("ord", "area_code")
        .agg(F.min("anchor").alias("anchor"))
    )
    found = areas.groupBy("ord").agg(
        F.count("anchor").alias("n_areas"),
        F.count("*").alias("n_areas_observed"),
        F.min("anchor").alias("first_anchor"),
        F.max("anchor").alias("last_anchor"),
        F.stddev_samp(_month_number("anchor")).alias("sd_months"),
    )
    return periods.join(found, "ord", "left").select(
        "ord",
        "name",
        F.coalesce("n_areas", F.lit(0)).alias("n_areas"),
        F.coalesce("n_areas_observed", F.lit(0)).alias("n_areas_observed"),
        "first_anchor",
        "last_anchor",
        months_between_calendar("first_anchor", "last_anchor").alias("spread_months"),
        "sd_months",
    )


def quote_drawdowns(quotes: DataFrame, episodes: DataFrame) -> DataFrame:
    """The deepest fall from a running high within each episode, at quote resolution.

    ``quotes`` has one row per ``symbol, quoted_at``; ``episodes`` has
    ``symbol, start_date, end_date`` without shared months. The running high
    is taken within each day and over the days before, so the quotes of a
    busy symbol are split by day.
    """
    key = ["symbol", "start_date", "end_date"]
    months = episodes.select(*key, _months("start_date", "end_date").alias("month"))
    inside = quotes.select("symbol", "quoted_at", "close", month_start("quoted_at").alias("month")).join(months, ["symbol", "month"])
    inside = inside.select(*key, "quoted_at", "close", F.to_date("quoted_at").alias("day"))
    days = inside.groupBy(*key, "day").agg(F.max("close").alias("top"))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    today = Window.partitionBy(*key, "day").orderBy("quoted_at").rowsBetween(Window.unboundedPreceding, 0)
    high = F.greatest(F.max("close").over(today), "before")
    falls = (
        inside.join(days.select(*key, "day", F.max("top").over(earlier).alias("before")), [*key, "day"])
        .select(*key, "quoted_at", "close", high.alias("high"))
        .where("high > 0")
        .withColumn("fall", (F.col("close") - F.col("high")) / F.col("high") * 100)
    )
    deepest = falls.groupBy(*key).agg(F.min(F.struct("fall", "quoted_at", "close", "high")).alias("d"))
    peaks = inside.join(deepest, key).where("close = d.high").groupBy(*key).agg(F.min("quoted_at").alias("peak_at"), F.first("d").alias("d"))
    return peaks.select(
        *key,
        "peak_at",
        F.col("d.high").alias("peak_close"),
        F.col("d.quoted_at").alias("trough_at"),
        F.col("d.close").alias("trough_close"),
        F.col("d.fall").alias("fall_pct"),
    )
