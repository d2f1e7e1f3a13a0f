"""Lagged correlation of the downturn flag with month-over-month response changes.

Per area, the panel's month-over-month changes of the rate and of monthly
tax revenue (absolute and percent) are correlated with each of the twelve
lagged downturn flags. The flags are unpivoted into (lag, flag) rows, and all
correlations, pair counts and conditional means come from one aggregation by
(area_code, lag): a small plan whatever the number of lags, one shuffle, with
partial aggregation.

Pearson r = sample covariance / (sample sd x sample sd) over complete pairs;
null with fewer than two pairs or a constant side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions.stats import correlation_p
from eventlag.operators.align import N_LAGS

CHANGES = ("unemp_abs", "unemp_pct", "tax_abs", "tax_pct")


def panel_changes(panel: DataFrame) -> DataFrame:
    """Add month-over-month changes over the area's previous panel row."""
    w = Window.partitionBy("area_code").orderBy("date")
    out = panel
    for name, col in (("unemp", "rate"), ("tax", "tax_revenue_monthly")):
        prev = F.lag(col).over(w)
        out = out.withColumn(f"_{name}_prev", prev)
        diff = F.col(col) - F.col(f"_{name}_prev")
        out = out.withColumn(f"{name}_abs", diff).withColumn(
            f"{name}_pct", F.try_divide(diff, F.col(f"_{name}_prev")) * 100
        )
    return out.drop("_unemp_prev", "_tax_prev")


def _corr(x: Column, y: Column) -> Column:
    xc, yc = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(xc) * F.stddev_samp(yc))


def _pairs(x: Column, y: Column) -> Column:
    return F.count(F.when(x.isNotNull() & y.isNotNull(), F.lit(1)))


def correlation_by_lag(panel: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """One row per (area_code, lag) with r_, n_ and m_ (conditional mean) of every change.

    The lagged flags are turned into rows (n_lags rows per panel month, a
    fixed multiple of the monthly panel), then one aggregation groups by
    (area_code, lag) with partial aggregation before its shuffle.
    """
    ch = panel_changes(panel)
    flags = F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"downturn_lag_{k}m").alias("flag")) for k in range(1, n_lags + 1)
    ])
    long = ch.select("area_code", *CHANGES, F.inline(flags))
    flag = F.col("flag")
    aggs = []
    for c in CHANGES:
        y = F.col(c)
        aggs += [
            _corr(flag.cast("double"), y).alias(f"r_{c}"),
            _pairs(flag, y).alias(f"n_{c}"),
            F.avg(F.when(flag == 1, y)).alias(f"m_{c}"),
        ]
    return long.groupBy("area_code", "lag").agg(*aggs)


def correlation_cells(by_lag: DataFrame) -> DataFrame:
    """Long form: area_code, lag, change, n (pairs), r, avg_change."""
    cells = [
        F.struct(
            F.lit(c).alias("change"),
            F.col(f"n_{c}").alias("n"),
            F.col(f"r_{c}").alias("r"),
            F.col(f"m_{c}").alias("avg_change"),
        )
        for c in CHANGES
    ]
    return by_lag.select("area_code", "lag", F.inline(F.array(*cells)))


def _wide(by_lag: DataFrame, prefix: str, out: str) -> DataFrame:
    return by_lag.select("area_code", "lag", *[F.col(f"{prefix}_{c}").alias(f"{out}_{c}") for c in CHANGES])


def lagged_correlation(by_lag: DataFrame) -> DataFrame:
    """Wide form: one row per (area_code, lag) with corr_<change> columns."""
    return _wide(by_lag, "r", "corr")


def conditional_mean_change(by_lag: DataFrame) -> DataFrame:
    """Wide form: one row per (area_code, lag) with avg_<change> columns."""
    return _wide(by_lag, "m", "avg")


def correlation_significance(cells: DataFrame) -> DataFrame:
    """p-value of each lagged correlation and whether it is below 0.05."""
    p = correlation_p("r", "n")
    return cells.select(
        "area_code", "lag", "change", "n", "r", p.alias("p"), (p < 0.05).alias("significant")
    )


def _best_lag(v: str) -> Column:
    """Greatest |v| (nulls skipped), smallest lag on ties: struct(lag, v)."""
    return F.max_by(
        F.struct(F.col("lag"), F.col(v)),
        F.when(F.col(v).isNotNull(), F.struct(F.abs(F.col(v)), -F.col("lag"))),
    )


def strongest_lag(cells: DataFrame) -> DataFrame:
    """Per area and change: lag of the largest |r| and of the largest |mean change|."""
    agg = cells.groupBy("area_code", "change").agg(_best_lag("r").alias("c"), _best_lag("avg_change").alias("m"))
    return agg.select(
        "area_code",
        "change",
        F.col("c.lag").alias("corr_lag"),
        F.col("c.r").alias("corr_value"),
        F.col("m.lag").alias("mean_lag"),
        F.col("m.avg_change").alias("mean_value"),
    )


def lag_correlation_report(cells: DataFrame) -> DataFrame:
    """Correlation, pair count, p-value, significance, conditional mean and strongest flag.

    The strongest lag of each (area, change) is a window aggregate over the
    twelve lag rows, so the report needs no join.
    """
    p = correlation_p("r", "n")
    corr_lag = _best_lag("r").over(Window.partitionBy("area_code", "change"))["lag"]
    return cells.select(
        "area_code", "lag", "change", "n", "r", p.alias("p"), (p < 0.05).alias("significant"), "avg_change",
        F.coalesce(F.col("lag") == corr_lag, F.lit(False)).alias("is_strongest"),
    )
