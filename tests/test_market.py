"""Test market analytics against hand-computed results and NumPy."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import (
    NAN,
    time_after_open,
    configured,
    nth_day,
    make_daily_price,
    frame,
    make_quote,
    make_tick,
)
from tests.comparing import assert_matches_sql, assert_rows, run_sql
from tickloom.functions.clock import floor_time, from_instant, to_instant
from tickloom.functions.matrices import masked_correlations
from tickloom.market import (
    bars,
    execution,
    factors,
    indicators,
    peers,
    prices,
    risk,
    structure,
)
from tickloom.market.calendar import tradable_prices
from tickloom.market.feed_quality import detect_price_spikes
from tickloom.market.ticks import JsonField
from tickloom.ml.clustering import k_means
from tickloom.plans import research, research_sql
from tickloom.plans.common_sql import RETURNS
from tickloom.plans.inputs import load_closes, load_returns
from tickloom.session import MAX_TASK_ROWS
from tickloom.sources.catalog import SCHEMAS, load
from tickloom.sources.responses import parse_responses


def make_daily_series(column: str, **values_by_symbol):
    rows = [
        (symbol, nth_day(i), float(value))
        for symbol, values in values_by_symbol.items()
        for i, value in enumerate(values)
    ]
    return frame(f"symbol string, trade_date date, {column} double", rows)


def returns_by_symbol(data_dir: str) -> dict[str, dict]:
    sql = f"WITH {RETURNS} SELECT symbol, trade_date, daily_return FROM returns"
    _, rows = run_sql(sql, data_dir)
    returns = defaultdict(dict)
    for symbol, trade_date, value in rows:
        returns[symbol][trade_date] = value
    return returns


def test_timestamp_arithmetic_handles_dst_gap_and_pre_epoch_times():
    times = [
        datetime(2024, 3, 10, 2, 34, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    result = frame("ts timestamp_ntz", [(time,) for time in times]).select(
        from_instant(to_instant("ts")), floor_time("ts", timedelta(minutes=5))
    )
    assert_rows(
        result,
        zip(times, [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 55)]),
    )


@pytest.mark.parametrize("start", [datetime(1, 1, 2), datetime(9999, 12, 31)])
def test_ticks_are_ordered_by_timestamp_before_sequence_number(start):
    ticks = [
        make_tick(2**63 - 1, start, 1.0),
        make_tick(-(2**63), start + timedelta(microseconds=1), 2.0),
    ]
    result = bars.daily_bars(frame(SCHEMAS["trade_ticks"], ticks))
    assert_rows(result.select("open", "close"), [(1.0, 2.0)])


def test_daily_closes_drop_day_when_latest_record_is_invalid():
    rows = [make_daily_price(1, nth_day(0), 5.0), make_daily_price(2, nth_day(0), NAN)]
    rows += [
        make_daily_price(3, nth_day(1), None),
        make_daily_price(4, nth_day(1), 6.0),
    ]
    assert_rows(
        prices.daily_closes(frame(SCHEMAS["daily_prices"], rows)),
        [("A", nth_day(1), 6.0)],
    )


def test_adjusted_closes_are_continuous_across_ex_date():
    action_rows = [
        (1, "A", "done", nth_day(2), 2.0, None),
        (2, "A", "done", nth_day(2), None, 1.0),
    ]
    actions = frame(SCHEMAS["corporate_actions"], action_rows * 2)
    adjusted = prices.adjust_closes(
        make_daily_series("close", A=[10, 10, 4, 4]), actions
    )
    assert_rows(
        adjusted.select("factor", "adj_close"), [(0.4, 4.0)] * 2 + [(1.0, 4.0)] * 2
    )


def test_indicators_are_exact_for_constant_series():
    constant_closes = make_daily_series("close", A=[34.39] * 40)

    def collect_distinct(df, *columns):
        return set(df.select(*columns).collect())

    assert collect_distinct(
        indicators.macd(constant_closes), "ema_26", "macd", "signal_line"
    ) == {(34.39, 0, 0)}
    assert collect_distinct(
        indicators.truncated_ewma(constant_closes, "close", 0.9, 30), "ewma"
    ) == {(34.39,)}
    assert collect_distinct(
        indicators.rolling_stats(constant_closes, "close", 20), "stddev_20"
    ) == {(None,), (0,)}
    assert collect_distinct(indicators.relative_strength(constant_closes), "rsi") == {
        (None,)
    }
    assert indicators.moving_average_crossings(constant_closes).isEmpty()


@pytest.mark.parametrize("spike", [1e22, 1e31, 1.7e308])
def test_extreme_close_is_included_in_both_moving_averages(spike):
    closes = make_daily_series("close", A=[10] * 25 + [spike] + [10] * 30)
    expected = [
        (nth_day(25), "up", spike / 5, spike / 20),
        (nth_day(30), "down", 10.0, spike / 20),
    ]
    assert_rows(indicators.moving_average_crossings(closes).drop("symbol"), expected)


def test_drawdown_keeps_first_date_of_repeated_peak():
    result = risk.with_drawdown(make_daily_series("close", A=[10, 5, 10, 20])).drop(
        "symbol", "close", "peak"
    )
    expected = [
        (nth_day(0), nth_day(0), 0.0, 0.0),
        (nth_day(1), nth_day(0), -0.5, -0.5),
        (nth_day(2), nth_day(0), 0.0, -0.5),
        (nth_day(3), nth_day(3), 0.0, -0.5),
    ]
    assert_rows(result, expected)


def test_beta_against_index_uses_overlapping_dates():
    stock = make_daily_series("daily_return", A=[1.5, 2.5, 4.5, 9])
    index = make_daily_series("daily_return", I=[1, 2, 4])
    assert_rows(risk.beta(stock, index), [("A", 3, 1.0, 0.5)])


def test_rolling_beta_handles_constant_nonzero_returns():
    constant_returns = [0.1] * 3
    one_symbol_result = risk.rolling_beta(
        make_daily_series("daily_return", A=constant_returns), n=3
    )
    assert_rows(one_symbol_result, [("A", nth_day(2), None, None)])
    two_symbol_result = risk.rolling_beta(
        make_daily_series("daily_return", A=constant_returns, B=[0.3, -0.1, 0.2]), n=3
    )
    assert_rows(
        two_symbol_result, [("A", nth_day(2), 0.0, None), ("B", nth_day(2), 2.0, 1.0)]
    )


@pytest.mark.parametrize("wobble", [1e-9, 1e-10, 1e-15])
def test_rolling_beta_is_numerically_stable_for_near_constant_returns(wobble):
    rng = np.random.default_rng(0)
    returns = rng.normal(0, 0.02, 130)
    near_constant = 0.001 + wobble * (returns / 0.02 + rng.normal(size=130))
    market = (returns + near_constant) / 2
    result = risk.rolling_beta(
        make_daily_series("daily_return", A=near_constant, B=returns)
    ).filter("symbol = 'A'")
    windows = {nth_day(end - 1): slice(end - 60, end) for end in range(60, 131)}
    expected = [
        (d, np.corrcoef(market[w], near_constant[w] - 0.001)[0, 1])
        for d, w in windows.items()
    ]
    assert_rows(result.select("trade_date", "r"), expected)


def test_rolling_beta_bounds_partition_size_for_many_symbols(spark):
    return_matrix = np.random.default_rng(0).normal(0, 0.02, (400, 7))
    returns = make_daily_series(
        "daily_return", **{f"S{i}": row for i, row in enumerate(return_matrix)}
    )
    with configured(spark, {MAX_TASK_ROWS.key: "70"}):
        result = risk.rolling_beta(returns, n=3)
    partition_counts = Counter(
        partition_id
        for _, partition_id in result.select("beta", F.spark_partition_id()).collect()
    )
    assert max(partition_counts.values()) <= 2 * 70
    market = return_matrix.mean(axis=0)
    windows = {nth_day(end - 1): slice(end - 3, end) for end in range(3, 8)}
    expected = [
        (f"S{i}", d, np.polyfit(market[w], row[w], 1)[0])
        for i, row in enumerate(return_matrix)
        for d, w in windows.items()
    ]
    assert_rows(result.drop("r"), expected)


def test_rolling_beta_plan_has_three_sorts(capsys):
    risk.rolling_beta(
        make_daily_series("daily_return", A=[0.1, 0.3, 0.2]), n=3
    ).explain()
    assert capsys.readouterr().out.count("Sort [") == 3


def test_backtest_handles_non_trading_days_halts_and_bonus_issues():
    # Days 5 and 6 are a weekend. A has a 1-for-1 bonus issue on day 4, and B is halted on day 7.
    raw_closes = {
        "A": {2: 10, 3: 11, 4: 6.6, 5: 99, 7: 6.6, 8: 9.9},
        "B": {2: 10, 3: 10, 4: 9, 8: 18},
    }
    rows = [
        (symbol, nth_day(n), close)
        for symbol in raw_closes
        for n, close in raw_closes[symbol].items()
    ]
    closes = frame("symbol string, trade_date date, close double", rows)
    actions = frame(
        SCHEMAS["corporate_actions"], [(1, "A", "done", nth_day(4), None, 1.0)]
    )
    calendar = frame(
        SCHEMAS["trade_calendar"], [(nth_day(n), n not in (5, 6)) for n in range(12)]
    )
    holdings = factors.return_bucket_holdings(
        tradable_prices(closes, actions, calendar), calendar, 2
    )
    expected = [
        (1, nth_day(3), 1, 0.2, 1.0, 0.19, 1.19),
        (1, nth_day(4), 1, 0.0, 0.0, 0.0, 1.19),
        (1, nth_day(7), 1, 0.5, 0.0, 0.5, 1.785),
        (2, nth_day(3), 1, -0.1, 1.0, -0.11, 0.89),
        (2, nth_day(4), 1, 0.0, 0.0, 0.0, 0.89),
        (2, nth_day(7), 1, 1.0, 0.0, 1.0, 1.78),
    ]
    assert_rows(factors.backtest(holdings, "bucket", cost=0.01), expected)


def test_risk_adjusted_returns_for_short_series():
    result = risk.risk_adjusted_returns(make_daily_series("close", A=[10, 14, 7, 9.8]))
    volatility = (252 * 0.27) ** 0.5
    downside = (252 * 0.25 / 3) ** 0.5
    assert_rows(
        result, [("A", 3, 25.2, volatility, 25.2 / volatility, 25.2 / downside, -0.5)]
    )


def test_spike_detection_falls_back_to_symbol_median_on_sparse_days():
    active_day = [
        make_tick(n, time_after_open(days=1), price)
        for n, price in enumerate([10.0, 10.0, 1.0, 10.0, 10.0])
    ]
    sparse_day = [
        make_tick(7, time_after_open(), 10.0),
        make_tick(8, time_after_open(), 100.0),
    ]
    no_baseline = [
        make_tick(9, time_after_open(), 10.0, symbol="B"),
        make_tick(10, time_after_open(), 100.0, symbol="B"),
    ]
    spikes = detect_price_spikes(
        frame(SCHEMAS["trade_ticks"], active_day + sparse_day + no_baseline)
    )
    assert_rows(spikes.select("seq", "median_price"), [(2, 10.0), (8, 10.0)])


def test_large_trade_is_not_split_across_volume_bars():
    ticks = [
        make_tick(n, time_after_open(seconds=n), 1.0 + n, size)
        for n, size in enumerate([10, 60, 0, 10, 20])
    ]
    result = bars.build_volume_bars(frame(SCHEMAS["trade_ticks"], ticks), per_day=4)
    expected = [(1, 1.0, 2.0, 70), (3, 4.0, 4.0, 10), (4, 5.0, 5.0, 20)]
    assert_rows(result.select("bar", "open", "close", "volume"), expected)


def test_spreads_are_weighted_by_quote_duration():
    rows = [
        make_quote(1, time_after_open(), 99.0, 101.0),
        make_quote(2, time_after_open(seconds=20), 98.0, 102.0),
    ]
    quotes = frame(SCHEMAS["book_quotes"], rows)
    result = execution.time_weighted_spreads(quotes, max_age=timedelta(minutes=1))
    assert_rows(
        result, [("A", time_after_open().date(), 2, 80.0, (20 * 200 + 60 * 400) / 80)]
    )


def test_json_with_trailing_content_is_malformed():
    # Every suffix except the whitespace deliberately corrupts the JSON.
    suffixes = [" ", ',"x":1', ',"body":{"k":8}', ',"whole":true},{"body":{}', "]", "}"]
    props = frame("props string", [('{"k":7}' + suffix,) for suffix in suffixes])
    assert_rows(
        props.select(JsonField("props", "k").read("bigint")), [(7,)] + [(None,)] * 5
    )
    valid_json = '{"code":0,"data":{"fields":[],"items":[]}}'
    responses = [
        (response_id, time_after_open(), valid_json + suffix)
        for response_id, suffix in enumerate(suffixes)
    ]
    parsed = parse_responses(frame(SCHEMAS["saved_responses"], responses))
    assert_rows(parsed.filter("problem IS NULL").select("response_id"), [(0,)])


def test_masked_correlations_detect_zero_variance_within_overlap():
    left = np.array([[0.1, 0.1, 0.1, 5.0], [1e6 + 1e-3, 1e6 + 2e-3, 1e6 + 3e-3, NAN]])
    right = np.array([[3.0, 2.0, 1.0, NAN], [NAN, NAN, 1.0, 2.0]])
    overlap_counts, r = masked_correlations(left, right, min_shared=3)
    assert overlap_counts.tolist() == [[3, 2], [3, 1]]
    np.testing.assert_allclose(r, [[NAN, NAN], [-1, NAN]])


def test_correlated_peers_match_sql_when_industry_spans_many_blocks(spark, odd_dir):
    instruments = load(spark, odd_dir, "instruments")
    result = peers.correlated_peers(
        load_returns(spark, odd_dir), instruments, block_symbols=2
    )
    assert_matches_sql(result, research_sql.CORRELATED_PEERS, odd_dir)


def test_comovement_groups_match_sql_when_industry_spans_many_blocks(spark, medium_dir):
    instruments = load(spark, medium_dir, "instruments")
    result = peers.comovement_groups(
        load_closes(spark, medium_dir), instruments, block_symbols=2
    )
    assert_matches_sql(result, research_sql.COMOVEMENT_GROUPS, medium_dir)


@pytest.mark.parametrize(
    "dense_dates", [structure.MAX_DENSE_DATES, 0], ids=["direct", "iterative"]
)
def test_principal_factors_match_dense_svd(spark, odd_dir, monkeypatch, dense_dates):
    monkeypatch.setattr(structure, "MAX_DENSE_DATES", dense_dates)
    returns = returns_by_symbol(odd_dir)
    dates = sorted({trade_date for series in returns.values() for trade_date in series})
    matrix = np.array(
        [
            [series.get(trade_date, NAN) for trade_date in dates]
            for series in returns.values()
        ]
    )
    centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
    _, singular_values, vectors = np.linalg.svd(centred)
    expected = [
        (i + 1, trade_date, loading, singular_values[i] ** 2 / (centred**2).sum())
        for i, vector in enumerate(vectors[:3])
        for trade_date, loading in zip(dates, vector * np.sign(max(vector, key=abs)))
    ]
    assert_rows(research.principal_return_factors(spark, odd_dir), expected)


def test_factor_count_does_not_exceed_matrix_rank():
    result = structure.principal_factors(
        make_daily_series("daily_return", A=[1, 3], B=[2, 6], C=[0.1, 0.1])
    )
    assert_rows(
        result, [(1, nth_day(0), 0.5**0.5, 1.0), (1, nth_day(1), -(0.5**0.5), 1.0)]
    )


def test_clusters_converge_with_low_inertia(spark, medium_dir):
    returns = {
        s: list(series.values()) for s, series in returns_by_symbol(medium_dir).items()
    }
    symbols = sorted(symbol for symbol, series in returns.items() if len(series) >= 60)
    features = np.array(
        [(np.mean(returns[s]), np.std(returns[s], ddof=1)) for s in symbols]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)

    rows = sorted(research.cluster_symbols(spark, medium_dir).collect())
    assert [row.symbol for row in rows] == symbols
    np.testing.assert_allclose([row[1:3] for row in rows], points, atol=1e-9)
    labels, first_indices, assignments = np.unique(
        [r.cluster for r in rows], return_index=True, return_inverse=True
    )
    assert (
        list(labels) == [symbols[index] for index in first_indices] and len(labels) == 5
    )
    centroids = np.array([points[assignments == i].mean(axis=0) for i in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments]
    assert (assigned_distances <= distances.min(axis=1) + 0.04).all()
    assert (assigned_distances**2).sum() <= 0.45 * (points**2).sum()


def test_k_means_assigns_one_cluster_per_distinct_point_when_fewer_than_k():
    points = [("a", 0.0), ("b", 0.0), ("c", 1e-9), ("d", 5.0)]
    clusters = k_means(frame("id string, x double", points), "id", ["x"], k=5)
    assert_rows(clusters.drop("x"), [("a", "a"), ("b", "a"), ("c", "c"), ("d", "d")])
