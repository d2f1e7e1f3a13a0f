"""Per-lag event-study statistics, t-tests, headlines and onset-lag distributions.

All of these aggregate the event x lag table (or its one-row-per-event
catalogue), whose size is events x 23; they group by (area, lag) or by lag
with partial aggregation, and the exact median needs only the distinct lag
values (at most 23) per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.functions.stats import one_sample_t_p

RESPONSES = ("unemp", "tax")


def _stat_aggs() -> list:
    out = []
    for r in RESPONSES:
        c = F.col(f"{r}_change")
        out += [
            F.avg(c).alias(f"avg_{r}_change"),
            F.stddev_samp(c).alias(f"std_{r}_change"),
            F.count(c).alias(f"n_{r}"),
        ]
    return out


STAT_COLUMNS = [
    "avg_unemp_change",
    "std_unemp_change",
    "n_unemp",
    "avg_tax_change",
    "std_tax_change",
    "n_tax",
]


def event_study_stats(events: DataFrame, by: Sequence[str] = ("area_code", "lag")) -> DataFrame:
    """Mean, sample sd and count of each response change per group of ``by``."""
    return events.groupBy(*by).agg(*_stat_aggs())


def with_ttests(stats: DataFrame) -> DataFrame:
    """Add p_unemp and p_tax: two-sided one-sample t-tests of each mean against 0."""
    return stats.select(
        "*",
        *[
            one_sample_t_p(f"avg_{r}_change", f"std_{r}_change", f"n_{r}").alias(f"p_{r}")
            for r in RESPONSES
        ],
    )


def _long(stats_p: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per group, lag and response: mean and p."""
    parts = [
        stats_p.select(
            *by,
            "lag",
            F.lit(r).alias("response"),
            F.col(f"avg_{r}_change").alias("mean"),
            F.col(f"p_{r}").alias("p"),
        )
        for r in RESPONSES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def response_headline(stats_p: DataFrame, by: Sequence[str] = ("area_code",)) -> DataFrame:
    """Peak lag and value, first positive and negative lag, significant lags.

    Over lags with a non-null mean; the smallest lag wins ties; significant
    lags are those with rounded p < 0.05, ascending.
    """
    long = _long(stats_p, by).where(F.col("mean").isNotNull())
    peak = F.max_by(F.struct("lag", "mean"), F.struct(F.col("mean"), -F.col("lag")))
    return long.groupBy(*by, "response").agg(
        peak["lag"].alias("peak_lag"),
        peak["mean"].alias("peak_mean"),
        F.min(F.when(F.col("mean") > 0, F.col("lag"))).alias("first_positive_lag"),
        F.min(F.when(F.col("mean") < 0, F.col("lag"))).alias("first_negative_lag"),
        F.sort_array(F.collect_list(F.when(F.col("p") < 0.05, F.col("lag")))).alias("significant_lags"),
    )


def onset_lag_distribution(catalog: DataFrame, by: Sequence[str] = ("area_code",)) -> DataFrame:
    """Events, events with an onset, and exact median, min and max onset lag per response."""
    parts = [
        catalog.select(*by, F.lit(r).alias("response"), F.col(f"{r}_lag_months").alias("lag_months"))
        for r in RESPONSES
    ]
    long = parts[0].unionByName(parts[1])
    return long.groupBy(*by, "response").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count("lag_months").alias("n_onsets"),
        F.percentile(F.col("lag_months"), F.lit(0.5)).alias("median_lag"),
        F.min("lag_months").alias("min_lag"),
        F.max("lag_months").alias("max_lag"),
    )


def mean_response_curve(selected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean response changes per lag over the selected event x lag rows."""
    return selected.groupBy(*by, "lag").agg(
        F.avg("unemp_change").alias("mean_unemp_change"),
        F.avg("tax_change").alias("mean_tax_change"),
        F.count(F.lit(1)).alias("n_events"),
    )


def named_event_curves(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Mean response curve of each named period across the areas whose events bear its name."""
    names = periods.select("name").distinct()
    named = events.join(names, "name")
    return named.groupBy("name", "lag").agg(
        F.avg("unemp_change").alias("mean_unemp_change"),
        F.avg("tax_change").alias("mean_tax_change"),
        F.count_distinct("area_code").alias("n_areas"),
    )


def select_named(events: DataFrame, periods: DataFrame) -> DataFrame:
    """Event x lag rows whose name equals a named period's name exactly."""
    names = periods.select("name").distinct()
    return events.join(names, "name", "left_semi").select(*events.columns)


def return_quantiles(returns: DataFrame, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of monthly_return (each an observed value).

    One pass with mergeable Greenwald-Khanna summaries; the rank error is
    at most n / accuracy.
    """
    est = returns.agg(F.percentile_approx("monthly_return", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return est.select(F.inline(pairs))
