"""Test every query with an exact result against its reference SQL implementation."""

import pytest

from tests.comparing import assert_matches_sql
from tickloom.plans import (
    loading,
    loading_sql,
    research,
    research_sql,
    reviews,
    reviews_sql,
    series,
    series_sql,
    streams,
    streams_sql,
    trading,
    trading_sql,
)

SQL_BY_QUERY = {
    trading.daily_bars_job: trading_sql.DAILY_BARS,
    trading.refresh_bars_nightly: trading_sql.DELIVERED_BARS,
    trading.intraday_bars: trading_sql.INTRADAY_BARS,
    trading.volume_bars: trading_sql.VOLUME_BARS,
    trading.hourly_top_movers: trading_sql.HOURLY_TOP_MOVERS,
    trading.realized_volatility: trading_sql.REALIZED_VOLATILITY,
    trading.trades_with_quotes: trading_sql.TRADES_WITH_QUOTES,
    trading.effective_spreads: trading_sql.EFFECTIVE_SPREADS,
    trading.time_weighted_spreads: trading_sql.TIME_WEIGHTED_SPREADS,
    trading.trailing_vwap: trading_sql.TRAILING_VWAP,
    trading.tick_quality_report: trading_sql.TICK_QUALITY,
    trading.late_tick_audit: trading_sql.LATE_TICKS,
    trading.price_spikes: trading_sql.PRICE_SPIKES,
    trading.turnover_rollup: trading_sql.TURNOVER_ROLLUP,
    trading.pivot_volume_by_hour: trading_sql.VOLUME_BY_HOUR,
    trading.trade_value_histogram: trading_sql.TRADE_VALUE_HISTOGRAM,
    trading.clip_trade_sizes: trading_sql.CLIPPED_TRADE_SIZES,
    trading.map_events_to_ticks: trading_sql.EVENTS_AS_TICKS,
    series.weekly_monthly_bars: series_sql.WEEKLY_MONTHLY_BARS,
    series.align_bars_to_calendar: series_sql.ALIGNED_BARS,
    series.trading_halts: series_sql.TRADING_HALTS,
    series.adjusted_closes: series_sql.ADJUSTED_CLOSES,
    series.period_returns: series_sql.PERIOD_RETURNS,
    series.rolling_close_stats: series_sql.ROLLING_CLOSE_STATS,
    series.truncated_ewma: series_sql.TRUNCATED_EWMA,
    series.macd_lines: series_sql.MACD_LINES,
    series.relative_strength: series_sql.RELATIVE_STRENGTH,
    series.moving_average_crossings: series_sql.MOVING_AVERAGE_CROSSINGS,
    series.running_drawdown: series_sql.RUNNING_DRAWDOWN,
    series.risk_adjusted_returns: series_sql.RISK_ADJUSTED_RETURNS,
    series.rolling_value_at_risk: series_sql.ROLLING_VALUE_AT_RISK,
    series.market_beta: series_sql.MARKET_BETA,
    series.rolling_beta: series_sql.ROLLING_BETA,
    series.lag_features: series_sql.LAG_FEATURES,
    series.sequence_windows: series_sql.SEQUENCE_WINDOWS,
    series.time_split: series_sql.TIME_SPLIT,
    series.regression_metrics: series_sql.NAIVE_FORECAST_ERRORS,
    research.rank_daily_returns: research_sql.DAILY_RETURN_RANKS,
    research.backtest_return_deciles: research_sql.RETURN_DECILE_BACKTEST,
    research.momentum_bucket_returns: research_sql.MOMENTUM_BUCKET_RETURNS,
    research.factor_rank_correlation: research_sql.FACTOR_RANK_CORRELATION,
    research.sector_neutral_scores: research_sql.SECTOR_NEUTRAL_SCORES,
    research.market_breadth: research_sql.MARKET_BREADTH,
    research.index_levels: research_sql.INDEX_LEVELS,
    research.correlated_peers: research_sql.CORRELATED_PEERS,
    research.comovement_groups: research_sql.COMOVEMENT_GROUPS,
    research.keep_latest_reports: research_sql.LATEST_REPORTS,
    research.trailing_year_financials: research_sql.TRAILING_YEAR_FINANCIALS,
    research.point_in_time_valuation: research_sql.POINT_IN_TIME_VALUATION,
    research.announcement_returns: research_sql.ANNOUNCEMENT_RETURNS,
    loading.load_export_files_strict: loading_sql.EXPORT_FILE_REPORT,
    loading.load_exports_with_quarantine: loading_sql.EXPORT_LINE_VERDICTS,
    loading.load_saved_responses: loading_sql.RESPONSE_CLOSES,
    loading.merge_price_history: loading_sql.MERGED_PRICE_HISTORY,
    loading.convert_table_formats: loading_sql.INSTRUMENTS_PER_FORMAT,
    loading.publish_checked_prices: loading_sql.CHECKED_PRICES,
    loading.index_membership_history: loading_sql.INDEX_STAYS,
    reviews.profile_columns: reviews_sql.COLUMN_PROFILE,
    reviews.column_correlations: reviews_sql.COLUMN_CORRELATIONS,
    reviews.review_summary_cube: reviews_sql.SUMMARY_CUBE,
    reviews.impute_by_sector: reviews_sql.IMPUTED_BY_SECTOR,
    reviews.scale_features: reviews_sql.SCALED_FEATURES,
    reviews.encode_categories: reviews_sql.ENCODED_CATEGORIES,
    reviews.prepare_training_set: reviews_sql.TRAINING_SET,
    reviews.feature_drift: reviews_sql.FEATURE_DRIFT,
    reviews.score_with_given_model: reviews_sql.ARREARS_SCORES,
    reviews.classification_metrics: reviews_sql.PRIOR_GRADE_METRICS,
    reviews.ranking_metrics: reviews_sql.LEVERAGE_RANKING_METRICS,
    streams.stream_bars_job: streams_sql.FINISHED_MINUTE_BARS,
    streams.stream_sliding_stats: streams_sql.FINISHED_SLIDING_STATS,
    streams.stream_trade_bursts: streams_sql.FINISHED_BURSTS,
    streams.stream_tick_archive: streams_sql.TICK_ARCHIVE,
    streams.stream_latest_quotes: streams_sql.LATEST_QUOTES,
    streams.stream_price_alerts: streams_sql.PRICE_ALERTS,
    streams.stream_trades_outside_quote: streams_sql.TRADES_OUTSIDE_QUOTE,
}
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), SQL_BY_QUERY[query], small_dir)


@parametrize_queries
def test_large_data_path_matches_sql_on_edge_case_tables(
    spark, odd_dir, as_if_huge, query
):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)
