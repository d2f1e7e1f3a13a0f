"""Scalar column expressions: text parsing, calendar arithmetic and t-tests."""

from eventlag.functions.columns import (
    month_label,
    month_start,
    months_between_calendar,
    normalise_symbol,
    pct_diff,
    plain_decimal,
    strip,
)
from eventlag.functions.stats import correlation_p, one_sample_t_p, t_two_sided_p

__all__ = [
    "correlation_p",
    "month_label",
    "month_start",
    "months_between_calendar",
    "normalise_symbol",
    "one_sample_t_p",
    "pct_diff",
    "plain_decimal",
    "strip",
    "t_two_sided_p",
]
