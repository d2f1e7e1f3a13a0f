"""Student-t p-values as Spark column expressions.

Spark has no t distribution, and SciPy is not assumed. With an integer number
of degrees of freedom the two-sided tail has an exact finite series
(Abramowitz and Stegun, Handbook of Mathematical Functions, 26.7.3 and 26.7.4)
in theta = atan(|t| / sqrt(df)):

* df = 1:      A = 2 theta / pi
* df odd > 1:  A = 2/pi * (theta + sin(theta) * sum_{k=1}^{(df-1)/2} u_k),
               u_1 = cos(theta), u_k = u_{k-1} * (2k - 2) / (2k - 1) * cos^2(theta)
* df even:     A = sin(theta) * sum_{k=0}^{(df-2)/2} w_k,
               w_0 = 1, w_k = w_{k-1} * (2k - 1) / (2k) * cos^2(theta)

and the two-sided p-value is 1 - A. The sums run as ``aggregate`` over a
``sequence``, so they are evaluated inside the JVM for every row.

Their length grows with df. Beyond ``SERIES_DF`` A is the integral of the
density instead, by Simpson's rule with a fixed number of steps:
A = 2 c * integral of cos(s / sqrt(df))^(df - 1) for s from 0 to theta sqrt(df),
where c = (1 - 1/(4 df) + 1/(32 df^2)) / sqrt(2 pi) up to terms below 1e-9.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlag.functions.columns import col_of

def _terms(first: Column, last: Column) -> Column:
    """``sequence(first, last)``, or an empty array when last < first."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


SERIES_DF = 1000
_STEPS = 400
# Beyond this many standard deviations the rest of the integral is below 1e-30.
_FAR = 12.0


def _central_area(theta: Column, df: Column) -> Column:
    """A for large ``df``, in a number of steps that doesn't depend on it."""
    root = F.sqrt(df)
    step = F.least(theta * root, F.lit(_FAR)) / _STEPS

    def term(k: Column) -> Column:
        weight = F.when((k == 0) | (k == _STEPS), 1.0).when(k % 2 == 1, 4.0).otherwise(2.0)
        return weight * F.exp((df - 1) * F.log(F.cos(k * step / root)))

    total = F.aggregate(F.sequence(F.lit(0), F.lit(_STEPS)), F.lit(0.0), lambda s, k: s + term(k))
    return 2 / math.sqrt(2 * math.pi) * (1 - 1 / (4 * df) + 1 / (32 * df * df)) * total * step / 3


def t_two_sided_p(t: str | Column, df: str | Column) -> Column:
    """Two-sided p-value of a Student-t statistic with integer ``df`` >= 1.

    Null when ``t`` or ``df`` is null or ``df`` < 1; 0 for an infinite ``t``.
    """
    t, all_df = col_of(t), col_of(df).cast("double")
    theta = F.atan(F.abs(t) / F.sqrt(all_df))
    df = F.least(all_df, F.lit(SERIES_DF)).cast("int")
    c2 = F.pow(F.cos(theta), 2)
    sin_t = F.sin(theta)

    even_sum = F.aggregate(
        _terms(F.lit(1), F.floor((df - 2) / 2).cast("int")),
        F.struct(F.lit(1.0).alias("w"), F.lit(1.0).alias("s")),
        lambda acc, k: F.struct(
            (acc["w"] * (2 * k - 1) / (2 * k) * c2).alias("w"),
            (acc["s"] + acc["w"] * (2 * k - 1) / (2 * k) * c2).alias("s"),
        ),
        lambda acc: acc["s"],
    )
    odd_sum = F.aggregate(
        _terms(F.lit(2), F.floor((df - 1) / 2).cast("int")),
        F.struct(F.cos(theta).alias("u"), F.cos(theta).alias("s")),
        lambda acc, k: F.struct(
            (acc["u"] * (2 * k - 2) / (2 * k - 1) * c2).alias("u"),
            (acc["s"] + acc["u"] * (2 * k - 2) / (2 * k - 1) * c2).alias("s"),
        ),
        lambda acc: acc["s"],
    )
    a = (
        F.when(all_df > SERIES_DF, _central_area(theta, all_df))
        .when(df == 1, 2.0 * theta / math.pi)
        .when(df % 2 == 1, 2.0 / math.pi * (theta + sin_t * odd_sum))
        .otherwise(sin_t * even_sum)
    )
    p = F.greatest(F.least(F.lit(1.0) - a, F.lit(1.0)), F.lit(0.0))
    return F.when(t.isNotNull() & (df >= 1), p)


def one_sample_t_p(mean: str | Column, sd: str | Column, n: str | Column) -> Column:
    """Two-sided one-sample t-test of a mean against zero, rounded to 4 decimals.

    t = mean / (sd / sqrt(n)) with n - 1 degrees of freedom. Null when n <= 1;
    when sd = 0 the statistic is infinite, so p = 0 for a non-zero mean and
    null for a zero mean.
    """
    mean, sd, n = col_of(mean), col_of(sd), col_of(n)
    t = mean / (sd / F.sqrt(n.cast("double")))
    return (
        F.when(n.isNull() | (n <= 1) | mean.isNull() | sd.isNull(), F.lit(None).cast("double"))
        .when(sd == 0, F.when(mean != 0, F.lit(0.0)))
        .otherwise(F.bround(t_two_sided_p(t, n - 1), 4))
    )


def correlation_p(r: str | Column, n: str | Column) -> Column:
    """Two-sided p-value of a Pearson correlation from n pairs, 4 decimals.

    t = r * sqrt((n - 2) / (1 - r^2)) with n - 2 degrees of freedom; p = 0
    when |r| = 1; null when r is null or n <= 2.
    """
    r, n = col_of(r), col_of(n)
    t = r * F.sqrt((n - 2).cast("double") / (F.lit(1.0) - r * r))
    return (
        F.when(r.isNull() | n.isNull() | (n <= 2), F.lit(None).cast("double"))
        .when(F.abs(r) >= 1.0, F.lit(0.0))
        .otherwise(F.bround(t_two_sided_p(t, n - 2), 4))
    )
