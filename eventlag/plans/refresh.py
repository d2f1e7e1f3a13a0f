"""Incremental refresh of the ingested tables, the panel and the event table.

A full rebuild rescans every raw quote, payload and receipt. The store below
instead keeps, per ingested table, the mergeable state of its aggregate (the
winning row of each key with the columns that order it), so a refresh reads
only the rows that arrived since the last load:

1. the new rows are reduced to their winners per key, merged with the stored
   winners of the same keys, and upserted (quotes: symbol-month; payloads:
   series-month; receipts: area, quarter and source);
2. the monthly index of every symbol that received quotes is re-derived
   (pct_change needs the previous month), over monthly rows only;
3. the panel rows of the areas touched by any new row are recomputed from the
   stored tables, and those of every other area are carried over;
4. the panel is compared with the version that the stored events were built
   from. Events are rebuilt for areas whose panel rows differ, and carried over
   for all others. Most loads repeat or add to months without changing a
   month's value, and then rebuild nothing.

The comparison also finds areas that a refresh stopped halfway left behind.
Areas and named periods count as fixed: after changing them, load into a new
store.

Every step writes a complete new version of its table before committing it,
and each is idempotent (merging the same rows again picks the same
winners), so a refresh stopped at any point and run again from the start
gives the same tables. Loading into an empty store is the same code path
with every key new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlag.operators import align, events, quotes, rates, receipts
from eventlag.sources.tables import VersionedTable

INDEX_KEY = ["symbol", "date"]
RATE_KEY = ["series_id", "date"]
RECEIPT_KEY = ["area_code", "date", "source"]


def _semi(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    return df.join(keys, on, "left_semi")


def _anti(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    return df.join(keys, on, "left_anti")


def changed_keys(before: DataFrame | None, after: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` for which two tables don't hold the same rows, equally often.

    Nulls equal nulls. Rows are counted per distinct row, with partial counts
    before the shuffle.
    """
    if before is None:
        return after.select(key).distinct()
    sides = after.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    return sides.groupBy(*after.columns).agg(F.sum("_n").alias("_n")).where("_n != 0").select(key).distinct()


class EventStore:
    """The ingested tables, panel and event table kept under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.index = VersionedTable(spark, f"{self.root}/index_monthly")
        self.rates = VersionedTable(spark, f"{self.root}/rate_monthly")
        self.receipts = VersionedTable(spark, f"{self.root}/receipts")
        self.panel = VersionedTable(spark, f"{self.root}/panel")
        self.events = VersionedTable(spark, f"{self.root}/events")
        #: The panel version that the current events were built from.
        self.built = VersionedTable(spark, f"{self.root}/events_built_from")

    # ------------------------------------------------------------ published views

    def index_monthly(self) -> DataFrame | None:
        t = self.index.read()
        return None if t is None else t.select("symbol", "date", "close", "pct_change")

    def rate_monthly(self) -> DataFrame | None:
        t = self.rates.read()
        return None if t is None else t.select("series_id", "date", "rate")

    def receipts_table(self) -> DataFrame | None:
        t = self.receipts.read()
        return None if t is None else t.select("area_code", "date", "source", "receipts_bn")

    def event_table(self) -> DataFrame | None:
        return self.events.read()

    # ------------------------------------------------------------ ingested tables

    def _refresh_index(self, new_quotes: DataFrame) -> DataFrame:
        """Upsert new quotes; returns the symbols whose monthly rows were rewritten."""
        picks = quotes.close_picks(quotes.clean_quotes(new_quotes))
        symbols = picks.select("symbol").distinct()
        current = self.index.read()
        if current is not None:
            kept = _semi(current, symbols, ["symbol"]).select(*picks.columns)
            picks = kept.unionByName(picks)
        merged = quotes.merge_close_picks(picks)
        self.index.upsert(quotes.with_pct_change(merged), INDEX_KEY)
        return symbols

    def _refresh_rates(self, new_payloads: DataFrame) -> DataFrame:
        """Upsert new payload observations; returns the touched series."""
        latest = rates.latest_rates(rates.rate_candidates(new_payloads))
        current = self.rates.read()
        if current is not None:
            keys = latest.select(*RATE_KEY).distinct()
            latest = rates.latest_rates(_semi(current, keys, RATE_KEY).select(*latest.columns).unionByName(latest))
        self.rates.upsert(latest, RATE_KEY)
        return latest.select("series_id").distinct()

    def _refresh_receipts(self, new_receipts: DataFrame) -> DataFrame:
        """Upsert new receipts; returns the touched areas."""
        latest = receipts.latest_receipts(receipts.receipt_candidates(new_receipts))
        current = self.receipts.read()
        if current is not None:
            keys = latest.select(*RECEIPT_KEY).distinct()
            merged_in = _semi(current, keys, RECEIPT_KEY).select(*latest.columns).unionByName(latest)
            latest = receipts.latest_receipts(merged_in)
        self.receipts.upsert(latest, RECEIPT_KEY)
        return latest.select("area_code").distinct()

    # ------------------------------------------------------------ panel and events

    def _panel_of(self, areas: DataFrame) -> DataFrame:
        """The panel rows of ``areas``, from the stored ingested tables."""
        index = _semi(self.index_monthly(), areas.select(F.col("index_symbol").alias("symbol")), ["symbol"])
        returns = align.monthly_returns(index)
        lag_features = align.downturn_lag_features(returns)
        rate_tbl = _semi(self.rate_monthly(), areas.select(F.col("rate_series").alias("series_id")), ["series_id"])
        official = _semi(receipts.stage_by_source(self.receipts_table()), areas.select("area_code"), ["area_code"])
        spine = align.month_spine(align.area_months(areas, returns), official)
        tax_monthly = align.quarterly_to_monthly(spine, official)
        return align.combined_panel(areas, lag_features, rate_tbl, tax_monthly)

    def refresh(
        self,
        new_quotes: DataFrame,
        new_payloads: DataFrame,
        new_receipts: DataFrame,
        areas: DataFrame,
        periods: DataFrame,
    ) -> DataFrame:
        """Merge rows that arrived since the last load; returns the event x lag table."""
        symbols = self._refresh_index(new_quotes)
        series = self._refresh_rates(new_payloads)
        receipt_areas = self._refresh_receipts(new_receipts)

        touched = (
            _semi(areas, symbols.select(F.col("symbol").alias("index_symbol")), ["index_symbol"])
            .select("area_code")
            .unionByName(_semi(areas, series.select(F.col("series_id").alias("rate_series")), ["rate_series"])
                         .select("area_code"))
            .unionByName(receipt_areas)
            .distinct()
        )
        affected_areas = _semi(areas, touched, ["area_code"])
        # The affected set is read several times below; keep it as a written layer.
        affected_areas = affected_areas.checkpoint(eager=True)
        codes = affected_areas.select("area_code").distinct()

        new_panel = self._panel_of(affected_areas)
        old_panel = self.panel.read()
        if old_panel is not None:
            new_panel = _anti(old_panel, codes, ["area_code"]).unionByName(new_panel)
        panel = self.panel.replace(new_panel)
        panel_version = self.panel.current_version()

        built = self.built.read()
        built_from = None if built is None else built.first()["panel_version"]
        before = None if built_from is None else self.panel.read(built_from)
        changed = changed_keys(before, panel, "area_code").checkpoint(eager=True)
        current = self.events.read()
        if current is None or not changed.isEmpty():
            changed_panel = _semi(panel, changed, ["area_code"])
            drivers = events.driver_events(changed_panel, periods)
            new_events = events.build_events(drivers, events.area_series(changed_panel))
            if current is not None:
                new_events = _anti(current, changed, ["area_code"]).unionByName(new_events)
            current = self.events.replace(new_events)
        self.built.replace(self.spark.createDataFrame([(panel_version,)], "panel_version string"))
        return current
