"""Data-quality checks: null counts, repeated keys and table contracts.

Each check is one aggregation per table (a single scan), reported as rows so
that checks of many tables union into one report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlag.functions.columns import timestamp_text


#: Rows whose keys one task compares. Raw keys rarely repeat, so a task remembers about as many.
ROWS_PER_TASK = 1_000_000


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, null_count (true nulls only)."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns]
    counts = df.agg(*aggs)
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count")) for c in df.columns]
    )
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(cells))


def _key_text(df: DataFrame, c: str) -> Column:
    t = df.schema[c].dataType
    if isinstance(t, T.TimestampNTZType):
        return timestamp_text(c)
    if isinstance(t, T.TimestampType):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(t, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def repeated_keys(df: DataFrame, check_name: str, key: Sequence[str]) -> DataFrame:
    """Key values occurring more than once (rows with a null key part ignored).

    key_value joins the parts with '|'; timestamps as yyyy-MM-dd HH:mm:ss.SSSSSS
    and dates as yyyy-MM-dd. Rows are dealt out by key before they are counted,
    to as many tasks as their number needs, so a task's memory doesn't grow
    with the table.
    """
    complete = df.where(F.greatest(*[F.col(k).isNull() for k in key]) == F.lit(False)) if len(key) > 1 else df.where(
        F.col(key[0]).isNotNull()
    )
    text = F.concat_ws("|", *[_key_text(df, k) for k in key])
    return (
        complete.select(*key)
        .repartition(df.count() // ROWS_PER_TASK + 1, *key)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(check_name).alias("check_name"), text.alias("key_value"), "n_rows")
    )


def contract_report(df: DataFrame, table_name: str, key: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """row_count, null_violations, duplicate_keys and passed for one table.

    null_violations counts rows with a null key part or required column;
    duplicate_keys counts key values that occur more than once. Two
    aggregations: per key, then over keys.
    """
    cols = [*key, *required]
    bad = F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.count_if(bad).alias("_bad"))
    r = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("null_violations"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"),
    )
    passed = (F.col("null_violations") == 0) & (F.col("duplicate_keys") == 0) & (F.col("row_count") > 0)
    return r.select(F.lit(table_name).alias("table_name"), "row_count", "null_violations", "duplicate_keys", passed.alias("passed"))


class ContractViolation(RuntimeError):
    """A table failed its contract in strict mode."""


def enforce(report: DataFrame) -> None:
    """Raise ContractViolation when any row of a contract report failed."""
    failed = report.where(~F.col("passed")).select("table_name").collect()
    if failed:
        names = ", ".join(r.table_name for r in failed)
        raise ContractViolation(f"contract check failed for: {names}")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name (lower case) and row_count."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name.lower()).alias("table_name"), "row_count")
         for name, df in tables.items()]
    )
