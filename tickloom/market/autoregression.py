"""Per-stock autoregressive models of log returns, with forecasts and prediction intervals.

Each stock's returns are packed into one array, whose size is bounded by the number of dates. Each
task fits a batch of stocks.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.market.prices import history_window, pack_series

FIT_SCHEMA = "intercept double, coefficients array<double>, noise_variance double"
# Z-score for a two-sided 95% interval of the normal distribution.
INTERVAL_Z_SCORE = 1.96


def _fit_autoregression(returns: np.ndarray, order: int) -> dict:
    windows = sliding_window_view(returns, order + 1)
    design_matrix = np.column_stack([np.ones(len(windows)), windows[:, -2::-1]])
    targets = windows[:, -1]
    weights, _, rank, _ = np.linalg.lstsq(design_matrix, targets, rcond=None)
    if rank <= order:
        weights = np.append(targets.mean(), np.zeros(order))
    variance = np.sum((targets - design_matrix @ weights) ** 2) / (
        len(targets) - len(weights)
    )
    return {
        "intercept": weights[0],
        "coefficients": weights[1:],
        "noise_variance": variance,
    }


def fit_autoregressions(
    prices: DataFrame, order: int = 5, min_returns: int = 60
) -> DataFrame:
    """Fit an autoregression with ``order`` lags to the log returns of each stock's ``price``.

    If the solution is not unique, only the intercept is fitted. ``coefficients`` and the
    ``recent`` returns that seed a forecast are ordered most recent first.
    """
    if not 0 < 2 * order < min_returns - 1:
        raise ValueError("min_returns must leave more samples than coefficients")

    @F.arrow_udf(FIT_SCHEMA)
    def least_squares(series: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fit_autoregression(returns.values[1:].to_numpy(), order)
                for returns in series
            ]
        )

    log_return = F.log(F.col("price") / F.lag("price").over(history_window()))
    packed = pack_series(prices.withColumn("move", log_return), "price", "move")
    n_returns = F.size("move") - 1
    fitted = packed.filter(n_returns >= min_returns).withColumn(
        "fit", least_squares("move")
    )
    return fitted.select(
        "symbol",
        F.element_at("trade_date", -1).alias("last_date"),
        F.element_at("price", -1).alias("last_price"),
        F.slice(F.reverse("move"), 1, order).alias("recent"),
        (n_returns - order).cast("bigint").alias("n_train"),
        "fit.*",
    )


def forecast_closes(models: DataFrame, horizon: int) -> DataFrame:
    """Forecast each model's close and 95% prediction interval for 1 to ``horizon`` bars ahead."""
    if horizon < 1:
        raise ValueError("the horizon is at least one bar")

    def sum_array(values: Column) -> Column:
        return F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
        )

    def extend_recurrence(latest_first: Column, intercept: Column) -> Column:
        """Return the next ``horizon`` values of the recurrence in chronological order."""

        def prepend_next_value(path: Column, _: Column) -> Column:
            next_value = intercept + sum_array(
                F.zip_with("coefficients", path, lambda a, b: a * b)
            )
            return F.array_prepend(path, next_value)

        path = F.aggregate(
            F.array_repeat(F.lit(0), horizon), latest_first, prepend_next_value
        )
        return F.reverse(F.slice(path, 1, horizon))

    paths = {
        "means": extend_recurrence(F.col("recent"), F.col("intercept")),
        # Cumulative impulse response: the effect of a unit shock on the total return at each step.
        "impacts": extend_recurrence(F.array().cast("array<double>"), F.lit(1.0)),
    }
    steps_ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    mean = sum_array(F.slice("means", 1, F.col("horizon")))
    squared_impacts = F.transform(
        F.slice("impacts", 1, F.col("horizon")), lambda x: x * x
    )
    half_width = INTERVAL_Z_SCORE * F.sqrt(
        F.col("noise_variance") * sum_array(squared_impacts)
    )
    log_returns = {
        "forecast_close": mean,
        "lower_close": mean - half_width,
        "upper_close": mean + half_width,
    }
    closes = [
        (F.col("last_price") * F.exp(value)).alias(name)
        for name, value in log_returns.items()
    ]
    forecasts = models.withColumns(paths).withColumn("horizon", steps_ahead)
    return forecasts.select("symbol", "horizon", "last_date", "n_train", *closes)
