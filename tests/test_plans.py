"""Test physical plan properties that affect scalability, and query results on empty input."""

import re

import pytest

from tickloom.plans import research, reviews, series, trading


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def named(query) -> str:
    return getattr(query, "__name__", str(query))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, capsys):
    trading.intraday_bars(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(price,0.0)" in plan and "received_at" not in plan
    assert "open_px" not in get_query_plan(
        series.period_returns(spark, small_dir), capsys
    )


@pytest.mark.parametrize(
    "query",
    [
        series.period_returns,
        series.rolling_close_stats,
        series.macd_lines,
        series.moving_average_crossings,
        series.running_drawdown,
        series.trading_halts,
        series.regression_metrics,
        trading.trades_with_quotes,
        trading.trailing_vwap,
    ],
    ids=named,
)
def test_query_shuffles_once_to_deduplicate_and_once_to_compute(
    spark, small_dir, capsys, query
):
    assert (
        len(re.findall(r"\bExchange ", get_query_plan(query(spark, small_dir), capsys)))
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        trading.trades_with_quotes,
        trading.trailing_vwap,
        trading.time_weighted_spreads,
        trading.volume_bars,
        reviews.ranking_metrics,
    ],
    ids=named,
)
def test_large_groups_are_partitioned_by_slice_without_python_udfs(
    spark, odd_dir, as_if_huge, capsys, query
):
    plan = get_query_plan(query(spark, odd_dir), capsys)
    assert re.search(r"hashpartitioning\(.*_slice", plan)
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


def test_market_beta_reuses_materialized_returns(spark, small_dir, capsys):
    assert not re.search(
        "FileScan|Window", get_query_plan(series.market_beta(spark, small_dir), capsys)
    )


def test_factors_are_unpivoted_after_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(research.factor_rank_correlation(spark, small_dir), capsys)
    assert re.findall(r"\b(Generate|Exchange) ", plan) == ["Generate", "Exchange"]


def test_bars_are_aggregated_without_sorting_ticks(spark, small_dir, capsys):
    assert "Sort" not in get_query_plan(trading.intraday_bars(spark, small_dir), capsys)


def test_late_tick_audit_avoids_window_functions(spark, small_dir, capsys):
    assert "Window" not in get_query_plan(
        trading.late_tick_audit(spark, small_dir), capsys
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(trading.hourly_top_movers(spark, small_dir), capsys)
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (trading.trade_value_histogram, 42),
        (trading.late_tick_audit, 6),
        (trading.turnover_rollup, 0),
        (trading.refresh_bars_nightly, 0),
        (reviews.column_correlations, 21),
        (reviews.profile_columns, 11),
        (reviews.feature_drift, 5),
        (research.principal_return_factors, 0),
        (research.cluster_symbols, 0),
    ],
    ids=named,
)
def test_reports_return_fixed_row_counts_on_empty_tables(
    spark, empty_dir, query, n_rows
):
    assert len(query(spark, empty_dir).collect()) == n_rows
