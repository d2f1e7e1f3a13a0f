"""How long series take to regain their level from before a downturn.

Many events are still below that level when the data end. Leaving them out
would make recoveries look fast, so they count as long as they are observed
(the product-limit estimator of survival analysis).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions.columns import months_between_calendar
from eventlag.operators import events


def _followed(series: str, field: str, since: Column, after: Column, goal: Column, falls: bool = False) -> Column:
    """When a series is back at ``goal``, later than ``after``, and when it was last observed; null without a date or goal."""

    def back(row: Column) -> Column:
        value = F.bround(row[field], 6)
        return (row["date"] > after) & ((value <= goal) if falls else (value >= goal))

    recovery = F.try_element_at(F.filter("series", back), F.lit(1))["date"]
    last = F.try_element_at(F.filter("series", lambda row: row[field].isNotNull()), F.lit(-1))["date"]
    return F.when(
        since.isNotNull() & after.isNotNull() & goal.isNotNull(),
        F.struct(F.lit(series).alias("series"), since.alias("since"), recovery.alias("recovery"), last.alias("last")),
    )


def recovery_times(events_series: DataFrame) -> DataFrame:
    """Per event and series: months until it recovers, or until the data end (``recovered`` false).

    ``events_series`` has driver events with their area's ``series`` (see
    :func:`eventlag.operators.events.with_series`). The index is followed from
    its peak; the responses from the event's anchor, once they have turned.
    Events without a turn or a baseline don't count for that response.
    """
    turned = events.with_baselines(events.with_fall_onset(events.with_rise_onset(events_series)))
    at_peak = F.try_element_at(F.filter("series", lambda row: row["date"] == F.col("peak_date")), F.lit(1))["index_close"]
    # Columns of their own, so that they are worked out once per event and not for every month it is followed.
    levels = {"index_goal": at_peak, "rate_goal": F.col("rate_baseline"), "tax_goal": F.col("tax_baseline")}
    aimed = turned.select("*", *[F.bround(level, 6).alias(name) for name, level in levels.items()])
    peak, anchor = F.col("peak_date"), F.col("anchor_date")
    lowest = F.when(F.col("trough_date").isNotNull(), F.greatest("peak_date", "trough_date"))
    followed = F.array(
        _followed("index", "index_close", peak, lowest, F.col("index_goal")),
        _followed("unemp", "rate", anchor, F.col("rise_extreme_date"), F.col("rate_goal"), falls=True),
        _followed("tax", "tax_revenue_monthly", anchor, F.col("fall_extreme_date"), F.col("tax_goal")),
    )
    end = F.coalesce("recovery", "last")
    return aimed.select(*events.EVENT_KEY, F.inline(F.array_compact(followed))).select(
        *events.EVENT_KEY, "series", months_between_calendar("since", end).alias("month"), F.col("recovery").isNotNull().alias("recovered")
    )


def recovery_curve(times: DataFrame) -> DataFrame:
    """Share of events not yet recovered after each month in which some recover.

    ``series, month, at_risk`` (events observed that long), ``recovered`` and
    ``unrecovered_share``.
    """
    # A row per series and month, however many events there are.
    months = times.groupBy("series", "month").agg(F.count("*").alias("n"), F.count_if("recovered").alias("recovered"))
    later = Window.partitionBy("series").orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.partitionBy("series").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = months.withColumn("at_risk", F.sum("n").over(later)).where("recovered > 0")
    share = F.product(1 - F.col("recovered") / F.col("at_risk")).over(so_far)
    return at_risk.select("series", "month", "at_risk", "recovered", share.alias("unrecovered_share"))
