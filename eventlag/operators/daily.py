"""Fall-and-recovery episodes on unresampled quotes.

The monthly detector collects a key's points into one array; an intraday
series is not bounded that way, and one busy symbol may hold a large part of
all quotes. The work is therefore done in two steps:

1. :func:`decisive_quotes` drops, for every hour of every symbol in parallel,
   the quotes that cannot change the detector's state, whatever state it
   enters the hour in. What is left grows with the hours and price records of
   a symbol, not with its quotes.
2. The remaining quotes of a symbol go to one task, sorted by time. A pandas
   batch iterator scans them with constant state carried across batches.

The rules are those of :func:`eventlag.operators.episodes.fall_scan`, and the
episodes are the same as from a scan of every quote.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlag.operators.episodes import FALL, FALL_MARGIN, FALL_RECOVERY

OUTPUT_SCHEMA = "symbol string, start_at timestamp_ntz, end_at timestamp_ntz"


class FallScanner:
    """Incremental fall detector over one ordered sequence of (time, value)."""

    def __init__(self, fall: float = FALL, recovery: float = FALL_RECOVERY, margin: float = FALL_MARGIN):
        self.fall, self.recovery, self.margin = fall, recovery, margin
        self.started = False
        self.open = False
        self.mark = self.mark_at = self.low = self.start = self.last = None
        self.cur: list | None = None
        self.done: list[tuple] = []

    def _emit(self, start, end) -> None:
        if self.cur is not None and start <= self.cur[1]:
            self.cur[1] = max(self.cur[1], end)
        else:
            if self.cur is not None:
                self.done.append(tuple(self.cur))
            self.cur = [start, end]

    def feed(self, times: np.ndarray, values: np.ndarray) -> None:
        for t, v in zip(times, values):
            if not self.started:
                self.started, self.mark, self.mark_at, self.last = True, v, t, t
                continue
            self.last = t
            m = self.mark
            if not self.open:
                if v > m:
                    self.mark, self.mark_at = v, t
                elif m != 0 and abs(v - m) / m * 100 <= self.margin:
                    self.mark_at = t
                elif m != 0 and (v - m) / m * 100 <= self.fall:
                    self.open, self.start, self.low = True, self.mark_at, v
            else:
                lo = min(self.low, v)
                if lo != 0 and (v - lo) / lo * 100 >= self.recovery:
                    self._emit(self.start, t)
                    self.open, self.mark, self.mark_at = False, v, t
                else:
                    self.low = lo

    def finish(self) -> list[tuple]:
        if self.open:
            self._emit(self.start, self.last)
        if self.cur is not None:
            self.done.append(tuple(self.cur))
            self.cur = None
        return self.done


def _scan_partition(batches: Iterator[pd.DataFrame], fall: float, recovery: float, margin: float) -> Iterator[pd.DataFrame]:
    symbol, scanner = None, None

    def flush(sym, sc) -> pd.DataFrame:
        eps = sc.finish()
        return pd.DataFrame(
            {"symbol": [sym] * len(eps), "start_at": [e[0] for e in eps], "end_at": [e[1] for e in eps]},
        )

    for pdf in batches:
        if pdf.empty:
            continue
        syms = pdf["symbol"].to_numpy()
        cuts = np.flatnonzero(syms[1:] != syms[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(pdf)]
        times = pdf["quoted_at"].to_numpy()
        vals = pdf["close"].to_numpy(dtype="float64")
        for a, b in zip(bounds[:-1], bounds[1:]):
            sym = syms[a]
            if sym != symbol:
                if scanner is not None:
                    out = flush(symbol, scanner)
                    if len(out):
                        yield out
                symbol, scanner = sym, FallScanner(fall, recovery, margin)
            scanner.feed(times[a:b], vals[a:b])
    if scanner is not None:
        out = flush(symbol, scanner)
        if len(out):
            yield out


def decisive_quotes(
    series: DataFrame,
    fall: float = FALL,
    recovery: float = FALL_RECOVERY,
    margin: float = FALL_MARGIN,
    stretch: Sequence[Column] | None = None,
) -> DataFrame:
    """The quotes that a fall scan needs, out of (symbol, quoted_at, close) rows.

    Each symbol's series is cut into stretches of time, an hour by default.
    ``stretch`` may name other columns, whose values must each cover one
    unbroken range of time. A stretch is calm when its highest quote lies less
    than a recovery above its lowest, and its lowest less than a fall below
    its highest. No episode can then both begin and end in it, so that only
    these of its quotes can count:

    * a new high, which moves the mark or ends a fall begun earlier;
    * a new low, which begins a fall from an earlier mark or deepens it;
    * a quote above all later ones, the last that can move the mark's date;
    * the last quote, at which an open episode ends when the series does.

    Other stretches, and those with quotes of zero or less, are kept whole.
    """
    hours = [F.to_date("quoted_at"), F.hour("quoted_at")]
    whole = Window.partitionBy("symbol", *(stretch or hours))
    earlier = whole.orderBy("quoted_at").rowsBetween(Window.unboundedPreceding, -1)
    later = whole.orderBy(F.desc("quoted_at")).rowsBetween(Window.unboundedPreceding, -1)
    # Just below the exact ratio, so that rounding never makes a stretch calm.
    to_fall = (1 - margin / 100) / (1 + fall / 100) if fall > -100 else float("inf")
    ratio = min(1 + recovery / 100, to_fall) * (1 - 1e-9)
    low, high = F.min("close").over(whole), F.max("close").over(whole)
    close = F.col("close")
    marked = series.select(
        "symbol",
        "quoted_at",
        "close",
        ((low > 0) & (high < low * ratio)).alias("calm"),
        F.coalesce(close > F.max("close").over(earlier), F.lit(True)).alias("new_high"),
        F.coalesce(close < F.min("close").over(earlier), F.lit(True)).alias("new_low"),
        F.coalesce(close > F.max("close").over(later), F.lit(True)).alias("last_high"),
    )
    return marked.where("not calm or new_high or new_low or last_high").select("symbol", "quoted_at", "close")


def daily_fall_episodes(
    dedup: DataFrame,
    fall: float = FALL,
    recovery: float = FALL_RECOVERY,
    margin: float = FALL_MARGIN,
) -> DataFrame:
    """Merged fall episodes per symbol over (symbol, quoted_at, close) rows.

    ``dedup`` must hold at most one row per (symbol, quoted_at).
    """
    ordered = (
        decisive_quotes(dedup.where("close IS NOT NULL"), fall, recovery, margin)
        .repartition("symbol")
        .sortWithinPartitions("symbol", "quoted_at")
    )
    return ordered.mapInPandas(lambda it: _scan_partition(it, fall, recovery, margin), OUTPUT_SCHEMA)


# The scan runs in Python workers; ship this module's code with the task so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
