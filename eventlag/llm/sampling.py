"""Bounded samples of labelled rows, for models that are fitted in one place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_label_sample(rows: DataFrame, label_col: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label (all of them where there are fewer).

    Rows are picked by a hash of their id and salt, so the same rows give the
    same sample on every run. The first pass reads ids and labels only.
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy(F.col(label_col).alias("label")).count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_003)) / 1_000_003.0
    picked: list[Column] = [(F.col(label_col) == k) & (draw < per_label / n) for k, n in counts.items() if k is not None]
    return rows.where(reduce(lambda a, b: a | b, picked, F.lit(False)))
