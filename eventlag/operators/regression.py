"""Joint effect of the last months' downturns on each response (distributed lags).

Lagged flags are 0 or 1, so all panel months with the same flags weigh the same
in a least-squares fit: their number, mean and variance say everything about
them. The panel is aggregated to these patterns, at most ``2 ** lags`` rows a
response at any input size, and each response is fitted from its patterns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.operators.align import N_LAGS
from eventlag.operators.correlation import CHANGES, panel_changes


def flag_patterns(panel: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """Per change and pattern of lagged flags: number, mean and population variance of the changes.

    The pattern has the flag of lag k as bit k - 1. Every change has a row, if
    need be with a count of 0.
    """
    flags = [F.col(f"downturn_lag_{k}m") for k in range(1, n_lags + 1)]
    pattern = sum((flag.cast("int") * (1 << k) for k, flag in enumerate(flags)), F.lit(0))
    cells = F.array(*[F.struct(F.lit(c).alias("change"), F.col(c).alias("value")) for c in CHANGES])
    # A missing flag makes the pattern null.
    rows = panel_changes(panel).select(pattern.alias("pattern"), F.inline(cells)).where("pattern is not null and value is not null")
    found = rows.groupBy("change", "pattern").agg(F.count("*").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"))
    none = panel.sparkSession.createDataFrame([(c, 0, 0, 0.0, 0.0) for c in CHANGES], found.schema)
    return found.unionByName(none)


def fit_patterns(patterns: pd.DataFrame, n_lags: int = N_LAGS) -> pd.DataFrame:
    """Coefficients and standard errors of one change; null where no single solution exists."""
    n = int(patterns["n"].sum())
    seen = patterns[patterns["n"] > 0]
    design = np.c_[np.ones(len(seen)), seen["pattern"].to_numpy()[:, None] >> np.arange(n_lags) & 1]
    coefficient = error = np.full(n_lags + 1, np.nan)
    if n > n_lags + 1 and np.linalg.matrix_rank(design) == n_lags + 1:
        weight, mean = seen["n"].to_numpy(float), seen["mean"].to_numpy()
        root = np.sqrt(weight)
        q, r = np.linalg.qr(design * root[:, None])
        coefficient = np.linalg.solve(r, q.T @ (mean * root))
        left = weight @ (seen["variance"].to_numpy() + (mean - design @ coefficient) ** 2)
        inverse = np.linalg.inv(r)
        error = np.sqrt(left / (n - n_lags - 1) * (inverse**2).sum(1))
    return pd.DataFrame(
        {"change": patterns["change"].iloc[0], "lag": np.arange(n_lags + 1), "n": n, "coefficient": coefficient, "std_error": error}
    )


def distributed_lags(panel: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """Least-squares fit of each change on an intercept (lag 0) and the lagged flags.

    ``change, lag, n, coefficient, std_error``, the errors with the residual
    variance of ``n - n_lags - 1`` degrees of freedom.
    """
    fitted = flag_patterns(panel, n_lags).groupBy("change").applyInPandas(
        lambda pdf: fit_patterns(pdf, n_lags), "change string, lag int, n long, coefficient double, std_error double"
    )
    return fitted.select("change", "lag", "n", *(F.nanvl(c, F.lit(None)).alias(c) for c in ("coefficient", "std_error")))
