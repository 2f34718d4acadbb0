"""Test forecasts, factor models, portfolios, trading rules and explainability against NumPy."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import nth_day, frame
from tests.comparing import assert_rows, run_sql
from tickloom.market.autoregression import fit_autoregressions, forecast_closes
from tickloom.market.factor_model import FACTORS, fit_factor_model
from tickloom.market.portfolios import minimum_variance_weights
from tickloom.market.prices import daily_returns
from tickloom.ml.nearest import find_nearest_neighbours
from tickloom.plans import research, series
from tickloom.plans.inputs import load_prices
from tickloom.plans.research_sql import POINT_IN_TIME_VALUATION
from tickloom.plans.series_sql import PRICES
from tickloom.sources.catalog import load


def prices_by_symbol(data_dir: str) -> dict[str, dict]:
    sql = f"WITH {PRICES} SELECT symbol, trade_date, price FROM prices ORDER BY trade_date"
    prices = defaultdict(dict)
    for symbol, trade_date, price in run_sql(sql, data_dir)[1]:
        prices[symbol][trade_date] = price
    return prices


def test_constant_growth_is_forecast_by_intercept_only():
    rows = [("A", nth_day(n), 2.0**n) for n in range(61)] + [
        ("B", nth_day(n), 1.0) for n in range(60)
    ]
    fitted = fit_autoregressions(
        frame("symbol string, trade_date date, price double", rows)
    )
    expected = [("A", n, nth_day(60), 55, *[2.0 ** (60 + n)] * 3) for n in (1, 2)]
    assert_rows(forecast_closes(fitted, 2), expected)


def test_factor_returns_are_null_for_rank_deficient_or_undersampled_dates():
    values = np.random.default_rng(0).normal(size=(4, 9, 4))
    values[1, :, 0], values[2, :, 2] = 0.1, values[2, :, 0] - 3 * values[2, :, 1]
    rows = [
        (nth_day(n), None, *row)
        for n in range(4)
        for row in values[n, : 4 if n == 3 else 9]
    ]
    double_fields = ", ".join(f"{name} double" for name in (*FACTORS, "outcome"))
    model = fit_factor_model(
        frame(f"trade_date date, sector string, {double_fields}", rows)
    )
    assert model.factor_returns.count() == 12
    assert_rows(model.factor_returns.dropna().select("trade_date"), [(nth_day(0),)] * 3)
    assert_rows(model.residuals.agg(F.count("residual"), F.sum("residual")), [(9, 0.0)])


@pytest.mark.parametrize("across_tasks", [False, True])
def test_minimum_variance_weights_satisfy_optimality_conditions(
    spark, odd_dir, across_tasks
):
    if across_tasks:
        returns = daily_returns(
            load_prices(spark, odd_dir).withColumn("close", F.col("price"))
        )
        instruments = load(spark, odd_dir, "instruments")
        rows = minimum_variance_weights(
            returns, instruments, max_task_symbols=2
        ).collect()
    else:
        rows = research.minimum_variance_weights(spark, odd_dir).collect()
    prices, scaled = prices_by_symbol(odd_dir), []
    for row in rows:
        dates, symbol_prices = zip(*prices[row.symbol].items())
        symbol_returns = np.divide(symbol_prices[1:], symbol_prices[:-1]) - 1
        scaled.append(
            dict(
                zip(
                    dates[1:],
                    (symbol_returns - symbol_returns.mean())
                    / (len(symbol_returns) - 1) ** 0.5,
                )
            )
        )
    covariance = np.array(
        [[sum(a[d] * b[d] for d in a if d in b) for a in scaled] for b in scaled]
    )
    weights = np.array([row.weight for row in rows])
    marginal_risk = (0.9 * covariance + 0.1 * np.diag(covariance.diagonal())) @ weights
    assert len(rows) > 5 and weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert (
        marginal_risk.min()
        == pytest.approx(weights @ marginal_risk)
        == rows[0].portfolio_volatility ** 2
    )


def test_trailing_stop_trades_match_sequential_backtest(spark, odd_dir):
    expected = []
    for symbol, price_by_date in prices_by_symbol(odd_dir).items():
        days = list(price_by_date.items())
        prices = list(price_by_date.values())
        entry_idx = None
        has_order = False
        for n, price in enumerate(prices):
            if has_order and entry_idx is not None:
                expected.append(
                    (symbol, *days[entry_idx], *days[n], price / prices[entry_idx] - 1)
                )
            if has_order:
                entry_idx = n if entry_idx is None else None
            if entry_idx is None:
                has_order = n >= 20 and round(price / max(prices[n - 20 : n]), 10) > 1
            else:
                has_order = round(price / max(prices[entry_idx : n + 1]), 10) <= 0.9
        if entry_idx is not None:
            expected.append(
                (
                    symbol,
                    *days[entry_idx],
                    None,
                    None,
                    prices[-1] / prices[entry_idx] - 1,
                )
            )
    assert {trade[3] is None for trade in expected} == {False, True}
    assert_rows(series.trailing_stop_trades(spark, odd_dir), expected)


def test_nearest_neighbours_are_exact_across_boxes_and_with_duplicate_points():
    points = np.random.default_rng(0).integers(-9, 9, (900, 3)) ** 3.0
    points[::3] = 0
    df = frame("id long, point array<double>", list(enumerate(points.tolist())))
    result = find_nearest_neighbours(
        df.filter("id >= 700"), df.filter("id < 700"), k=4, box_points=20
    )
    expected = [
        (query, neighbour, distance, rank)
        for query in range(700, 900)
        for rank, (distance, neighbour) in enumerate(
            sorted(
                zip(np.linalg.norm(points[:700] - points[query], axis=1), range(700))
            )[:4],
            1,
        )
    ]
    assert_rows(result, expected)
