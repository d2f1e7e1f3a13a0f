"""Episode detection: fall-and-recovery and rise episodes in ordered series.

Both detectors are sequential state machines: each reset depends on all
earlier resets, so neither a running extreme nor a session window gives the
same answer. They run as one ``aggregate`` fold over a key's points sorted by
date, which keeps the scan inside the JVM and runs keys in parallel. The
points of one key are bounded by the calendar (monthly series), so one
array per key stays small however large the panel grows. Unresampled series,
which are not bounded, use :func:`eventlag.operators.daily.daily_fall_episodes`.

Fall rules (percent of the mark), first match wins, starting in *seek* with
the first point as the mark:

* seek, v > mark: the mark moves to (v, d)
* seek, |v - mark| / mark * 100 <= margin: only the mark's date moves
* seek, (v - mark) / mark * 100 <= fall: open at the mark's date, low = v
* open: low = min(low, v); (v - low) / low * 100 >= recovery closes the
  episode at d, and (v, d) becomes the mark

Rise rules (absolute points): v < mark moves the mark; |v - mark| <= margin
moves its date; v - mark >= rise counts a confirmation and opens at the
mark's date once ``confirm`` consecutive rows agree; open tracks the high and
closes when high - v >= recovery. Any other seek row resets the count.

An episode still open at the end closes at the last date. Episodes whose
start is at or before the previous episode's end are merged. Divisions by a
zero mark match no rule. Values are compared as raw doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions.columns import months_between_calendar
from eventlag.session import spread

FALL = -19.0
FALL_RECOVERY = 5.0
FALL_MARGIN = 0.0
RISE = 2.0
RISE_RECOVERY = 1.0
RISE_MARGIN = 0.0
CONFIRM = 3

Num = float | int | Column


def _lit(x: Num) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _episode(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start_date"), end.alias("end_date"))


def _initial(points: Column, extra: dict[str, Column]) -> Column:
    first = F.try_element_at(points, F.lit(1))
    no_episodes = F.filter(F.array(_episode(first["d"], first["d"])), lambda e: F.lit(False))
    fields = {
        "st": F.lit(0),
        "m": first["v"],
        "md": first["d"],
        "s": first["d"],
        "has": F.lit(False),
        "cs": first["d"],
        "ce": first["d"],
        "eps": no_episodes,
        "last": first["d"],
        **extra,
    }
    return F.struct(*[c.alias(k) for k, c in fields.items()])


def _emit(acc: Column, when_: Column, start: Column, end: Column) -> dict[str, Column]:
    """Fields of the merged-episode buffer after possibly emitting (start, end)."""
    touch = acc["has"] & (start <= acc["ce"])
    push = when_ & acc["has"] & ~touch
    return {
        "eps": F.when(push, F.concat(acc["eps"], F.array(_episode(acc["cs"], acc["ce"])))).otherwise(acc["eps"]),
        "cs": F.when(when_ & ~touch, start).otherwise(acc["cs"]),
        "ce": F.when(when_, F.when(touch, F.greatest(acc["ce"], end)).otherwise(end)).otherwise(acc["ce"]),
        "has": acc["has"] | when_,
    }


def _finish(acc: Column) -> Column:
    is_open = acc["st"] == 1
    e = _emit(acc, is_open, acc["s"], acc["last"])
    return F.when(e["has"], F.concat(e["eps"], F.array(_episode(e["cs"], e["ce"])))).otherwise(e["eps"])


def _rest(points: Column) -> Column:
    return F.filter(points, lambda x, i: i > 0)


def fall_scan(points: Column, fall: Num = FALL, recovery: Num = FALL_RECOVERY, margin: Num = FALL_MARGIN) -> Column:
    """Merged fall episodes of ``points`` (array<struct<d, v>> sorted by d, v non-null).

    Returns array<struct<start_date, end_date>>; empty for an empty array.
    """
    fall, recovery, margin = _lit(fall), _lit(recovery), _lit(margin)
    init = _initial(points, {"lo": F.lit(0.0)})

    def step(acc: Column, x: Column) -> Column:
        v, d, m = x["v"], x["d"], acc["m"]
        seek = acc["st"] == 0
        up = v > m
        flat = ~up & _true(F.try_divide(F.abs(v - m), m) * 100 <= margin)
        drop = ~up & ~flat & _true(F.try_divide(v - m, m) * 100 <= fall)
        lo2 = F.least(acc["lo"], v)
        opens = seek & drop
        closes = ~seek & _true(F.try_divide(v - lo2, lo2) * 100 >= recovery)
        e = _emit(acc, closes, acc["s"], d)
        fields = {
            "st": F.when(opens, 1).when(closes, 0).otherwise(acc["st"]),
            "m": F.when((seek & up) | closes, v).otherwise(m),
            "md": F.when((seek & (up | flat)) | closes, d).otherwise(acc["md"]),
            "s": F.when(opens, acc["md"]).otherwise(acc["s"]),
            "has": e["has"],
            "cs": e["cs"],
            "ce": e["ce"],
            "eps": e["eps"],
            "last": d,
            "lo": F.when(opens, v).when(~seek, lo2).otherwise(acc["lo"]),
        }
        return F.struct(*[c.alias(k) for k, c in fields.items()])

    return F.aggregate(_rest(points), init, step, _finish)


def rise_scan(
    points: Column,
    rise: Num = RISE,
    recovery: Num = RISE_RECOVERY,
    margin: Num = RISE_MARGIN,
    confirm: int | Column = CONFIRM,
) -> Column:
    """Merged rise episodes of ``points`` (array<struct<d, v>> sorted by d, v non-null)."""
    rise, recovery, margin = _lit(rise), _lit(recovery), _lit(margin)
    confirm = confirm if isinstance(confirm, Column) else F.lit(int(confirm))
    init = _initial(points, {"hi": F.lit(0.0), "n": F.lit(0)})

    def step(acc: Column, x: Column) -> Column:
        v, d, m = x["v"], x["d"], acc["m"]
        seek = acc["st"] == 0
        down = v < m
        flat = ~down & (F.abs(v - m) <= margin)
        rising = ~down & ~flat & (v - m >= rise)
        opens = seek & rising & (acc["n"] + 1 >= confirm)
        hi2 = F.greatest(acc["hi"], v)
        closes = ~seek & (hi2 - v >= recovery)
        e = _emit(acc, closes, acc["s"], d)
        fields = {
            "st": F.when(opens, 1).when(closes, 0).otherwise(acc["st"]),
            "m": F.when((seek & down) | closes, v).otherwise(m),
            "md": F.when((seek & (down | flat)) | closes, d).otherwise(acc["md"]),
            "s": F.when(opens, acc["md"]).otherwise(acc["s"]),
            "has": e["has"],
            "cs": e["cs"],
            "ce": e["ce"],
            "eps": e["eps"],
            "last": d,
            "hi": F.when(opens, v).when(~seek, hi2).otherwise(acc["hi"]),
            "n": F.when(seek, F.when(rising, acc["n"] + 1).otherwise(0)).when(closes, 0).otherwise(acc["n"]),
        }
        return F.struct(*[c.alias(k) for k, c in fields.items()])

    return F.aggregate(_rest(points), init, step, _finish)


def points_of(series: Column, date_field: str, value_field: str, since: Column | None = None) -> Column:
    """array<struct<d, v>> from an array of structs: non-null values, optionally date >= since."""

    def keep(x: Column) -> Column:
        ok = x[value_field].isNotNull()
        return ok if since is None else ok & (x[date_field] >= since)

    return F.transform(
        F.filter(series, keep), lambda x: F.struct(x[date_field].alias("d"), x[value_field].alias("v"))
    )


def extreme_in(points: Column, start: Column, end: Column, direction: str) -> Column:
    """struct<d, v> of the least ('down') or greatest ('up') value in [start, end]; earliest on ties."""
    if direction not in ("down", "up"):
        raise ValueError(f"direction must be 'down' or 'up', not {direction!r}")
    inside = F.filter(points, lambda x: (x["d"] >= start) & (x["d"] <= end))
    if direction == "down":
        best = F.array_min(F.transform(inside, lambda x: F.struct(x["v"].alias("k"), x["d"].alias("d"))))
        return F.when(best.isNotNull(), F.struct(best["d"].alias("d"), best["k"].alias("v")))
    best = F.array_min(F.transform(inside, lambda x: F.struct((-x["v"]).alias("k"), x["d"].alias("d"))))
    return F.when(best.isNotNull(), F.struct(best["d"].alias("d"), (-best["k"]).alias("v")))


def collect_points(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str) -> DataFrame:
    """One row per key: ``points`` = array<struct<d, v>> of non-null values sorted by date.

    Use only for series whose length per key is bounded (e.g. monthly).
    """
    pts = F.sort_array(F.collect_list(F.struct(F.col(date_col).alias("d"), F.col(value_col).alias("v"))))
    per_key = df.where(F.col(value_col).isNotNull()).groupBy(*keys).agg(pts.alias("points"))
    return spread(per_key, *keys) if keys else per_key


def fall_episodes(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str = "date",
    value_col: str = "close",
    fall: Num = FALL,
    recovery: Num = FALL_RECOVERY,
    margin: Num = FALL_MARGIN,
) -> DataFrame:
    """Merged fall episodes per key: keys..., start_date, end_date."""
    pts = collect_points(df, keys, date_col, value_col)
    return pts.select(*keys, F.inline(fall_scan(F.col("points"), fall, recovery, margin)))


def rise_episodes(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str = "date",
    value_col: str = "rate",
    rise: Num = RISE,
    recovery: Num = RISE_RECOVERY,
    margin: Num = RISE_MARGIN,
    confirm: int = CONFIRM,
) -> DataFrame:
    """Merged rise episodes per key: keys..., start_date, end_date."""
    pts = collect_points(df, keys, date_col, value_col)
    return pts.select(*keys, F.inline(rise_scan(F.col("points"), rise, recovery, margin, confirm)))


def episodes_with_extremes(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    direction: str,
    **params: Num,
) -> DataFrame:
    """Episodes with the date and value of their trough ('down') or peak ('up')."""
    pts = collect_points(df, keys, date_col, value_col)
    if direction == "down":
        scan = fall_scan(F.col("points"), **params)
    else:
        scan = rise_scan(F.col("points"), **params)
    eps = pts.select(*keys, "points", scan.alias("_eps")).select(*keys, "points", F.inline("_eps"))
    ext = extreme_in(F.col("points"), F.col("start_date"), F.col("end_date"), direction)
    return eps.select(
        *keys,
        "start_date",
        "end_date",
        ext["d"].alias("extreme_date"),
        ext["v"].alias("extreme_value"),
    )


def episode_counts(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    falls: Sequence[float],
    recovery: float = FALL_RECOVERY,
    margin: float = FALL_MARGIN,
) -> DataFrame:
    """Number of merged fall episodes per key under each fall threshold (zeros kept)."""
    pts = collect_points(df, keys, date_col, value_col)
    th = pts.select(*keys, "points", F.explode(F.array(*[F.lit(float(f)) for f in falls])).alias("fall_threshold"))
    n = F.size(fall_scan(F.col("points"), F.col("fall_threshold"), recovery, margin))
    return th.select(*keys, "fall_threshold", n.cast("bigint").alias("n_episodes"))


def merge_intervals(df: DataFrame, keys: Sequence[str] = (), start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Merge intervals that overlap or touch (start <= greatest end so far in the group).

    Output: keys..., start, end, n_merged. A running max of earlier ends and
    a running count of group breaks label the groups; one window per key.
    """
    order = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    breaks = df.withColumn("_new", F.when(prev_end.isNull() | (F.col(start) > prev_end), 1).otherwise(0))
    grouped = breaks.withColumn("_g", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*keys, "_g").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.count(F.lit(1)).alias("n_merged")
    ).drop("_g")


def _month_buckets(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH")))


def label_episodes(episodes: DataFrame, periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Name each episode after the named period it overlaps most, else after its start month.

    overlap = days from max(starts) to min(ends); only overlap > 0 qualifies;
    ties go to the smallest ``ord``. Output adds name, anchor_date and
    overlap_days (null when unnamed).

    The interval join is an equi-join on month buckets (a day both intervals
    contain lies in a month both contain), followed by the exact overlap test,
    so no pair of episode and period is compared unless they share a month.
    """
    pm = periods.select(
        "ord", "name",
        F.col("start_date").alias("p_start"), F.col("end_date").alias("p_end"),
        _month_buckets(F.col("start_date"), F.col("end_date")).alias("bucket"),
    )
    em = episodes.select(*keys, "start_date", "end_date", _month_buckets(F.col("start_date"), F.col("end_date")).alias("bucket"))
    overlap = F.datediff(F.least("end_date", "p_end"), F.greatest("start_date", "p_start"))
    cand = em.join(pm, "bucket").select(*keys, "start_date", "ord", "name", "p_start", overlap.alias("overlap"))
    best = (
        cand.where(F.col("overlap") > 0)
        .groupBy(*keys, "start_date")
        .agg(F.max_by(F.struct("name", "p_start", "overlap"), F.struct("overlap", -F.col("ord"))).alias("b"))
    )
    default_name = F.concat(F.lit("Downturn "), F.date_format("start_date", "MMM yyyy"))
    return episodes.join(best, [*keys, "start_date"], "left").select(
        *keys,
        "start_date",
        "end_date",
        F.coalesce(F.col("b.name"), default_name).alias("name"),
        F.coalesce(F.col("b.p_start"), F.col("start_date")).alias("anchor_date"),
        F.col("b.overlap").cast("int").alias("overlap_days"),
    )


def backfill_named_periods(
    series: DataFrame,
    labels: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    date_col: str = "date",
    value_col: str = "close",
) -> DataFrame:
    """Named periods a key's episodes did not take, with the peak and trough inside each.

    For each key and period whose name is not among the key's label names,
    over the key's non-null values with period start <= date <= period end:
    peak and trough dates (earliest on ties; the trough may come first), the
    percent drop from peak to trough (2 decimals, half-even), and the
    calendar months between them. Periods with no values are skipped.
    """
    pm = periods.select(
        "name", F.col("start_date").alias("anchor_date"), F.col("end_date").alias("p_end"),
        _month_buckets(F.col("start_date"), F.col("end_date")).alias("bucket"),
    )
    s = series.where(F.col(value_col).isNotNull()).select(
        *keys, F.col(date_col).alias("d"), F.col(value_col).alias("v"), F.trunc(date_col, "month").alias("bucket")
    )
    inside = s.join(pm, "bucket").where((F.col("d") >= F.col("anchor_date")) & (F.col("d") <= F.col("p_end")))
    taken = labels.select(*keys, "name").distinct()
    ext = (
        inside.join(taken, [*keys, "name"], "left_anti")
        .groupBy(*keys, "name", "anchor_date")
        .agg(
            F.min_by(F.struct("d", "v"), F.struct(-F.col("v"), F.col("d"))).alias("peak"),
            F.min_by(F.struct("d", "v"), F.struct(F.col("v"), F.col("d"))).alias("trough"),
        )
    )
    drop = F.bround(F.try_divide(F.col("trough.v") - F.col("peak.v"), F.col("peak.v")) * 100, 2)
    return ext.select(
        *keys,
        "name",
        "anchor_date",
        F.col("peak.d").alias("peak_date"),
        F.col("trough.d").alias("trough_date"),
        drop.alias("pct_drop"),
        months_between_calendar(F.col("peak.d"), F.col("trough.d")).alias("duration_months"),
    )
