"""Jobs: one function per query, each taking (spark, data_dir) and returning a DataFrame.

``data_dir`` is a landing folder holding the input tables as Parquet
(``quotes``, ``payloads``, ``receipts``, ``areas``, ``named_periods``). Jobs
that write tables put them under :func:`eventlag.session.output_root`, a
folder inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlag.operators import align, correlation, episodes, events, quality, quotes, rates, receipts, recovery, regression, reports, single, stats, studies
from eventlag.operators.daily import daily_fall_episodes as _daily_fall
from eventlag.plans.export import export_passing
from eventlag.plans.snapshots import catalog_snapshots, change_log
from eventlag.plans.study import Study
from eventlag.session import output_root
from eventlag.sources.files import EventExport
from eventlag.sources.raw import INPUT_TABLES, read_table
from eventlag.sources.tables import VersionedTable
from eventlag.streaming import feeds

# ---------------------------------------------------------------- ingest


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes with normalised symbol and numeric close; repeats kept."""
    return Study(spark, data_dir).clean_quotes


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of invalid raw quotes with the reason."""
    return quotes.quote_rejects(Study(spark, data_dir).inputs.quotes)


def dedup_first_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid quote per symbol and timestamp: the first delivered."""
    return quotes.dedup_first_quote(Study(spark, data_dir).clean_quotes).select(
        "symbol", "quoted_at", "quote_id", "close"
    )


def monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last valid close of each calendar month per symbol."""
    return Study(spark, data_dir).monthly_close


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads that arrived without an observations array."""
    return rates.payload_rejects(Study(spark, data_dir).inputs.payloads)


def quotes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate quotes, quarantine rejects, and upsert the monthly index table."""
    s = Study(spark, data_dir)
    root = output_root(spark, data_dir)
    VersionedTable(spark, f"{root}/quote_rejects").replace(quotes.quote_rejects(s.inputs.quotes))
    return VersionedTable(spark, f"{root}/index_monthly").upsert(s.index_monthly, ["symbol", "date"])


def rate_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten payloads, reject malformed ones, and upsert the monthly rate table."""
    s = Study(spark, data_dir)
    root = output_root(spark, data_dir)
    VersionedTable(spark, f"{root}/payload_rejects").replace(rates.payload_rejects(s.inputs.payloads))
    VersionedTable(spark, f"{root}/observation_rejects").replace(rates.observation_rejects(s.inputs.payloads))
    return VersionedTable(spark, f"{root}/rate_monthly").upsert(s.rate_monthly, ["series_id", "date"])


def receipts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise receipts and upsert one value per area, quarter and source."""
    s = Study(spark, data_dir)
    root = output_root(spark, data_dir)
    return VersionedTable(spark, f"{root}/receipts").upsert(s.receipts_table, ["area_code", "date", "source"])


def late_quote_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end closes that change once quotes arriving over two days late count."""
    return quotes.late_quote_impact(Study(spark, data_dir).inputs.quotes)


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of monthly returns pooled over all symbols."""
    return stats.return_quantiles(Study(spark, data_dir).returns, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])


def active_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols quoted per calendar month ."""
    return quotes.active_symbols(Study(spark, data_dir).clean_quotes)


# ---------------------------------------------------------------- alignment


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional monthly returns with the 5 % downturn flag."""
    return Study(spark, data_dir).returns


def downturn_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns with the downturn flag of each of the previous 12 rows."""
    return Study(spark, data_dir).lag_features


def log_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log of month-end closes."""
    return align.log_levels(Study(spark, data_dir).monthly_close)


def trailing_window_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end closes within the trailing ten years of each symbol's last month."""
    mc = Study(spark, data_dir).monthly_close.select("symbol", "date", "close")
    return align.trailing_window(mc, years=10)


def stage_receipts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official quarterly receipts per area."""
    return Study(spark, data_dir).official


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index months of each area between its first and last official quarter."""
    return Study(spark, data_dir).spine


def asof_quarter_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spine month matched with the latest official quarter on or before it."""
    return Study(spark, data_dir).tax_monthly.select("area_code", "date", "quarter_date", "receipts_saar")


def quarterly_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly annual-rate receipts spread onto the monthly spine, per month."""
    return Study(spark, data_dir).tax_monthly


def combined_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly panel per area, written as a table."""
    s = Study(spark, data_dir)
    return VersionedTable(spark, f"{output_root(spark, data_dir)}/panel").replace(s.panel)


# ---------------------------------------------------------------- episodes


def fall_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall-and-recovery episodes in each symbol's month-end closes."""
    return Study(spark, data_dir).symbol_episodes


def rise_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rise episodes in each monthly rate series."""
    return episodes.rise_episodes(Study(spark, data_dir).rate_monthly, ["series_id"], "date", "rate")


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of fall episodes per symbol under several fall thresholds."""
    mc = Study(spark, data_dir).monthly_close
    return episodes.episode_counts(mc, ["symbol"], "date", "close", [-10.0, -15.0, -19.0, -25.0, -30.0])


def merge_touching_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named periods merged into disjoint intervals."""
    return episodes.merge_intervals(Study(spark, data_dir).periods.select("start_date", "end_date"))


def episode_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trough of each index fall episode and peak of each rate rise episode."""
    s = Study(spark, data_dir)
    down = episodes.episodes_with_extremes(s.monthly_close, ["symbol"], "date", "close", "down")
    up = episodes.episodes_with_extremes(s.rate_monthly, ["series_id"], "date", "rate", "up")
    cols = ["start_date", "end_date", "extreme_date", "extreme_value"]
    return down.select(F.lit("down").alias("direction"), F.col("symbol").alias("series"), *cols).unionByName(
        up.select(F.lit("up").alias("direction"), F.col("series_id").alias("series"), *cols)
    )


def episode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index fall episodes named after the named period they overlap most."""
    return Study(spark, data_dir).symbol_labels


def backfill_named_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named periods no episode of a symbol took, with the peak and trough inside."""
    s = Study(spark, data_dir)
    return episodes.backfill_named_periods(s.monthly_close, s.symbol_labels, s.periods, ["symbol"], "date", "close")


def daily_fall_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall-and-recovery episodes on the unresampled first-delivered quotes."""
    dedup = quotes.dedup_first_quote(Study(spark, data_dir).clean_quotes)
    return _daily_fall(dedup)


# ---------------------------------------------------------------- events


def driver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index downturn events per area: detected and backfilled."""
    return Study(spark, data_dir).driver_events


def first_rise_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """First labour-market rise after each event anchor."""
    return events.first_rise_after(Study(spark, data_dir).events_series)


def first_fall_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """First monthly tax-revenue fall after each event anchor."""
    return events.first_fall_after(Study(spark, data_dir).events_series)


def event_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month pre-event baseline of each response."""
    return events.baselines(Study(spark, data_dir).events_series)


def event_lag_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each response from its baseline at lags 1..23."""
    return events.lag_responses(Study(spark, data_dir).events_series)


def build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event x lag table, written as a table."""
    s = Study(spark, data_dir)
    return VersionedTable(spark, f"{output_root(spark, data_dir)}/events").replace(s.build_events)


def onset_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labour-market onset lag of each event under rise thresholds 1 to 3."""
    return events.onset_sensitivity(Study(spark, data_dir).events_series, [1.0, 1.5, 2.0, 2.5, 3.0])


# ---------------------------------------------------------------- statistics


def event_study_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and lag: mean, sample sd and count of each response change."""
    return Study(spark, data_dir).stats.select("area_code", "lag", *stats.STAT_COLUMNS)


def event_study_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and lag: two-sided t-test p-values of each mean change."""
    return Study(spark, data_dir).stats.select("area_code", "lag", "p_unemp", "p_tax")


def pooled_event_study_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lag over all areas: statistics and t-test p-values."""
    return Study(spark, data_dir).pooled_stats.select("lag", *stats.STAT_COLUMNS, "p_unemp", "p_tax")


def response_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and response: peak lag, first signed lags and significant lags."""
    return stats.response_headline(Study(spark, data_dir).stats, by=("area_code",))


def pooled_response_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline of the pooled per-lag statistics."""
    return stats.response_headline(Study(spark, data_dir).pooled_stats, by=())


def onset_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and response: onset counts and the median, min and max lag."""
    return stats.onset_lag_distribution(Study(spark, data_dir).catalog, by=("area_code",))


def pooled_onset_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onset-lag distribution per response over all areas."""
    return stats.onset_lag_distribution(Study(spark, data_dir).catalog, by=())


def mean_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean change per lag over events named after a named period, all areas."""
    s = Study(spark, data_dir)
    return stats.mean_response_curve(stats.select_named(s.build_events, s.periods))


def named_event_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response curve of each named period across areas."""
    s = Study(spark, data_dir)
    return stats.named_event_curves(s.build_events, s.periods)


def event_study(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Raw inputs to ingested tables, panel, event table and per-lag statistics.

    Writes the quarantined rows, the three ingested tables, the panel and the
    event table, each as a committed version, so a rerun after a stop gives
    the same outputs. An empty event table is an error and is not committed:
    the last good one stays. ``strict`` also checks every table's keys and
    required columns, and fails before anything is written.
    """
    root = output_root(spark, data_dir)
    s = Study(spark, data_dir)
    if strict:
        quality.enforce(_contract_reports(s))
    index_tbl = quotes_ingest(spark, data_dir)
    rate_tbl = rate_payload_ingest(spark, data_dir)
    receipts_tbl = receipts_ingest(spark, data_dir)
    official = receipts.stage_by_source(receipts_tbl)
    returns = align.monthly_returns(index_tbl)
    spine = align.month_spine(align.area_months(s.inputs.areas, returns), official)
    tax = align.quarterly_to_monthly(spine, official)
    panel = align.combined_panel(s.inputs.areas, align.downturn_lag_features(returns), rate_tbl, tax)
    panel_tbl = VersionedTable(spark, f"{root}/panel").replace(panel)
    ev = events.build_events(events.driver_events(panel_tbl, s.periods), events.area_series(panel_tbl))
    ev = ev.checkpoint()
    if ev.isEmpty():
        raise RuntimeError("the event table is empty: no downturn events were found")
    ev_tbl = VersionedTable(spark, f"{root}/events").replace(ev)
    st = stats.with_ttests(stats.event_study_stats(ev_tbl))
    return st.select("area_code", "lag", *stats.STAT_COLUMNS, "p_unemp", "p_tax")


def baseline_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean responses per lag when the baseline is 3, 6 or 12 months long."""
    return studies.baseline_sensitivity(Study(spark, data_dir).events_series, [3, 6, 12])


def abnormal_response_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses after downturns beyond what is normal for the area over the same time."""
    s = Study(spark, data_dir)
    return studies.abnormal_responses(events.lag_responses(s.events_series), studies.normal_changes(s.panel))


def area_event_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many areas' indices began to fall within each named period, and how close together."""
    s = Study(spark, data_dir)
    return studies.period_overlap(episodes.fall_episodes(s.panel, ["area_code"], "date", "index_close"), s.panel, s.periods)


def symbol_daily_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deepest fall within each monthly episode, measured on single quotes."""
    s = Study(spark, data_dir)
    return studies.quote_drawdowns(quotes.dedup_first_quote(s.clean_quotes), s.symbol_episodes)


def national_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study on one typical series, the monthly medians over all areas."""
    s = Study(spark, data_dir)
    root = output_root(spark, data_dir)
    panel = VersionedTable(spark, f"{root}/national_panel").replace(single.typical_series(s.panel))
    rows = single.build_events(panel, s.periods).checkpoint()
    if rows.isEmpty():
        raise RuntimeError("the event table is empty: the typical series has no downturn events")
    table = VersionedTable(spark, f"{root}/national_events").replace(rows)
    return stats.with_ttests(stats.event_study_stats(table, by=("lag",))).select("lag", *stats.STAT_COLUMNS, "p_unemp", "p_tax")


def event_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of events whose index, rate and tax revenue have not yet regained their level, by month."""
    return recovery.recovery_curve(recovery.recovery_times(Study(spark, data_dir).events_series))


def guarded_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event tables of areas that pass their checks; the others keep their earlier export."""
    s = Study(spark, data_dir)
    return export_passing(s.build_events, s.panel, EventExport(spark, f"{output_root(spark, data_dir)}/event_export"))


def event_table_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table exported as CSV in place of an earlier export, and read back."""
    return EventExport(spark, f"{output_root(spark, data_dir)}/event_csv").replace(Study(spark, data_dir).build_events)


def event_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that each year's arrivals added, changed or removed, written as a table."""
    fetched = read_table(spark, data_dir, "payloads").select(F.year("fetched_at").alias("year")).where("year is not null").distinct()
    years = sorted(r["year"] for r in fetched.collect())
    snapshots = catalog_snapshots(spark, data_dir, years).checkpoint()
    return VersionedTable(spark, f"{output_root(spark, data_dir)}/event_changes").replace(change_log(snapshots, years))


# ---------------------------------------------------------------- correlation


def distributed_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint effect of the last twelve months' downturn flags on each response change."""
    return regression.distributed_lags(Study(spark, data_dir).panel)


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and lag 1..12: correlation of the lagged flag with each change."""
    return correlation.lagged_correlation(Study(spark, data_dir).correlation_by_lag)


def conditional_mean_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and lag 1..12: mean change over months with the lagged flag set."""
    return correlation.conditional_mean_change(Study(spark, data_dir).correlation_by_lag)


def correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """p-value and significance of each lagged correlation."""
    return correlation.correlation_significance(Study(spark, data_dir).correlation_cells)


def strongest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and change: the lag of the strongest correlation and mean change."""
    return correlation.strongest_lag(Study(spark, data_dir).correlation_cells)


def lag_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole correlation analysis per area, written as a report table."""
    rep = correlation.lag_correlation_report(Study(spark, data_dir).correlation_cells)
    return VersionedTable(spark, f"{output_root(spark, data_dir)}/lag_correlation_report").replace(rep)


# ---------------------------------------------------------------- reports


def event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event with its driver and response columns."""
    return Study(spark, data_dir).catalog


def event_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable event catalogue ranked from the deepest drop."""
    return reports.catalog_report(Study(spark, data_dir).catalog)


def top_downturns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 deepest index drops per area."""
    return reports.top_downturns(Study(spark, data_dir).catalog, k=15)


def lag_vs_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with an onset, ordered by onset lag, with |drop| and start year."""
    return reports.lag_vs_magnitude(Study(spark, data_dir).catalog)


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's events in time order and by number of observed lags."""
    return reports.order_events(Study(spark, data_dir).build_events)


def event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel months from 6 before to 24 after each event anchor."""
    s = Study(spark, data_dir)
    return reports.event_window(s.catalog, s.panel)


def event_lag_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's curve on every lag observed in its area."""
    return reports.event_lag_grid(Study(spark, data_dir).build_events)


def select_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event x lag rows of events named after a named period."""
    s = Study(spark, data_dir)
    return stats.select_named(s.build_events, s.periods)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: panel months, first and last month, and number of events."""
    s = Study(spark, data_dir)
    prof = s.panel.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n_months"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    n_ev = s.build_events.groupBy("area_code").agg(F.count_distinct("name", "peak_date").alias("n_events"))
    return prof.join(n_ev, "area_code", "left").select(
        "area_code", "n_months", "first_date", "last_date", F.coalesce("n_events", F.lit(0)).alias("n_events")
    )


# ---------------------------------------------------------------- quality


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of every input table."""
    return quality.union_all([quality.null_counts(read_table(spark, data_dir, t), t) for t in INPUT_TABLES])


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, invalid, late and repeated rows and corrections per vendor feed and month."""
    return quotes.feed_quality(Study(spark, data_dir).inputs.quotes)


def unique_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated raw key values in quotes and receipts."""
    s = Study(spark, data_dir)
    return quality.repeated_keys(s.inputs.quotes, "quotes_symbol_time", ["symbol", "quoted_at"]).unionByName(
        quality.repeated_keys(s.inputs.receipts, "receipts_key", ["area_code", "date", "source"])
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every input table present."""
    from pyspark.errors import AnalysisException

    present = {}
    for t in INPUT_TABLES:
        try:
            present[t] = read_table(spark, data_dir, t)
        except AnalysisException:
            continue
    return quality.row_counts(present)


def _contract_reports(s: Study) -> DataFrame:
    return quality.union_all(
        [
            quality.contract_report(s.index_monthly, "index_monthly", ["symbol", "date"], ["close"]),
            quality.contract_report(s.rate_monthly, "rate_monthly", ["series_id", "date"], ["rate"]),
            quality.contract_report(s.receipts_table, "receipts", ["area_code", "date", "source"], ["receipts_bn"]),
            quality.contract_report(s.build_events, "events", events.EVENT_KEY + ["lag"]),
        ]
    )


def table_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, required-column and non-empty checks of the four written tables."""
    return _contract_reports(Study(spark, data_dir))


def materialize_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the seven staging, intermediate and mart tables; report their row counts."""
    s = Study(spark, data_dir)
    root = output_root(spark, data_dir)
    layers = {
        "stg_index": s.index_monthly,
        "stg_rate": s.rate_monthly,
        "stg_receipts": s.official,
        "int_monthly_returns": s.returns,
        "int_lag_features": s.lag_features,
        "int_tax_monthly": s.tax_monthly,
        "fct_combined_monthly": s.panel,
    }
    written = {name: VersionedTable(spark, f"{root}/layers/{name}").replace(df) for name, df in layers.items()}
    return quality.row_counts(written)


# ---------------------------------------------------------------- streams


def _landed(data_dir: str, name: str) -> str:
    """A pattern that matches a table's path only, be it one file or a folder of files."""
    return f"{data_dir}/{name}.parque[t]"


def quotes_stream_monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end closes maintained from the quote feed read as a stream."""
    root = output_root(spark, data_dir)
    return feeds.quotes_monthly_close_stream(
        spark, _landed(data_dir, "quotes"), f"{root}/stream_tables", f"{root}/stream_checkpoints"
    )


def payload_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly rate table maintained from payloads read as a stream."""
    root = output_root(spark, data_dir)
    return feeds.payload_rate_stream(
        spark, _landed(data_dir, "payloads"), f"{root}/stream_tables", f"{root}/stream_checkpoints"
    )
