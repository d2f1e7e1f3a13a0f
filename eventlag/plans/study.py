"""The event-study pipeline over one landing folder, built lazily.

``Study`` wires the operators into the pipeline

    quotes   -> valid quotes -> month-end closes -> returns -> lag features -+
    payloads -> rate candidates -> latest rates ------------------------------+-> panel
    receipts -> latest receipts -> official quarters -> spine -> monthly tax -+
    panel -> area series -> driver events -> event x lag table -> statistics

Every attribute is a DataFrame built once per ``Study``. Three layers are
materialized with ``checkpoint()`` into the session's checkpoint folder when
first used: the monthly index table (the one aggregation over the raw
quotes, by far the largest input), the monthly panel and the event x lag
table. Each later step reads a materialized layer, so the raw quotes are
scanned once however many branches use them, lineage stays short, and a
lost executor only recomputes from the last layer.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from eventlag.operators import align, correlation, episodes, events, quotes, rates, receipts, reports, stats
from eventlag.session import by_rows
from eventlag.sources.raw import Inputs


class Study:
    """Lazy DataFrames of the pipeline over the tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.inputs = Inputs(spark, data_dir)
        self.materialize = materialize

    def _layer(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize else df

    # ingest
    @cached_property
    def clean_quotes(self) -> DataFrame:
        return quotes.clean_quotes(self.inputs.quotes)

    @cached_property
    def monthly_close(self) -> DataFrame:
        return quotes.monthly_close(self.clean_quotes)

    @cached_property
    def index_monthly(self) -> DataFrame:
        monthly = quotes.with_pct_change(self.monthly_close.select("symbol", "date", "close"))
        return self._layer(monthly.select("symbol", "date", "close", "pct_change"))

    @cached_property
    def index_rows(self) -> int:
        """Rows of the monthly index table; 0, for not known, where it isn't materialized."""
        return self.index_monthly.count() if self.materialize else 0

    @cached_property
    def rate_candidates(self) -> DataFrame:
        return rates.rate_candidates(self.inputs.payloads)

    @cached_property
    def rate_monthly(self) -> DataFrame:
        return rates.latest_rates(self.rate_candidates).select("series_id", "date", "rate")

    @cached_property
    def receipts_table(self) -> DataFrame:
        return receipts.receipts_table(self.inputs.receipts)

    @cached_property
    def official(self) -> DataFrame:
        return receipts.stage_by_source(self.receipts_table)

    # alignment
    @cached_property
    def returns(self) -> DataFrame:
        return align.monthly_returns(self.index_monthly)

    @cached_property
    def lag_features(self) -> DataFrame:
        return align.downturn_lag_features(by_rows(self.returns, self.index_rows, "symbol"))

    @cached_property
    def spine(self) -> DataFrame:
        return align.month_spine(align.area_months(self.inputs.areas, self.returns), self.official)

    @cached_property
    def tax_monthly(self) -> DataFrame:
        return align.quarterly_to_monthly(self.spine, self.official)

    @cached_property
    def panel(self) -> DataFrame:
        return self._layer(
            align.combined_panel(self.inputs.areas, self.lag_features, self.rate_monthly, self.tax_monthly, rows=self.index_rows)
        )

    # events
    @cached_property
    def periods(self) -> DataFrame:
        return self.inputs.named_periods

    @cached_property
    def area_series(self) -> DataFrame:
        return events.area_series(self.panel)

    @cached_property
    def driver_events(self) -> DataFrame:
        return events.driver_events(self.panel, self.periods)

    @cached_property
    def events_series(self) -> DataFrame:
        return events.with_series(self.driver_events, self.area_series)

    @cached_property
    def build_events(self) -> DataFrame:
        return self._layer(events.build_events(self.driver_events, self.area_series))

    @cached_property
    def catalog(self) -> DataFrame:
        return reports.event_catalog(self.build_events)

    @cached_property
    def stats(self) -> DataFrame:
        return stats.with_ttests(stats.event_study_stats(self.build_events))

    @cached_property
    def pooled_stats(self) -> DataFrame:
        return stats.with_ttests(stats.event_study_stats(self.build_events, by=("lag",)))

    # correlation
    @cached_property
    def correlation_by_lag(self) -> DataFrame:
        return correlation.correlation_by_lag(self.panel)

    @cached_property
    def correlation_cells(self) -> DataFrame:
        return correlation.correlation_cells(self.correlation_by_lag)

    # symbol-level episodes (all month-end closes, not only panel months)
    @cached_property
    def symbol_episodes(self) -> DataFrame:
        return episodes.fall_episodes(self.monthly_close, ["symbol"], "date", "close")

    @cached_property
    def symbol_labels(self) -> DataFrame:
        return episodes.label_episodes(self.symbol_episodes, self.periods, ["symbol"])


__all__ = ["Study"]
