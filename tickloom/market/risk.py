"""Risk metrics: drawdown, risk-adjusted returns, beta and value at risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import (
    relative_change,
    clamp,
    sample_stddev,
    has_variation,
)
from tickloom.market.prices import (
    DAILY_KEYS,
    history_window,
    past_return,
    expanding_window,
    with_market_return,
)
from tickloom.operators.trailing import trailing_row_sums

TRADING_DAYS_PER_YEAR = 252


def with_drawdown(closes: DataFrame) -> DataFrame:
    """Add the running ``peak``, the date it was first reached, ``drawdown`` and ``max_drawdown``."""
    peak = F.col("peak")
    is_new_peak = ~peak.eqNullSafe(F.lag(peak).over(history_window()))
    return (
        closes.withColumn("peak", F.max("close").over(expanding_window()))
        .withColumn("peak_date", F.when(is_new_peak, F.col("trade_date")))
        .withColumn("drawdown", relative_change("close", peak))
        .withColumns(
            {
                "peak_date": F.max("peak_date").over(expanding_window()),
                "max_drawdown": F.min("drawdown").over(expanding_window()),
            }
        )
    )


def risk_adjusted_returns(closes: DataFrame) -> DataFrame:
    """Compute annualised return, volatility, Sharpe, Sortino and maximum drawdown per symbol.

    ``sharpe`` divides the mean return by the volatility and ``sortino`` by the downside deviation.
    No risk-free rate is deducted, and a ratio is null when its denominator is zero.
    """
    daily_return = F.col("daily_return")
    sqrt_days = TRADING_DAYS_PER_YEAR**0.5
    annual_return = F.avg(daily_return) * TRADING_DAYS_PER_YEAR
    volatility = F.when(F.count("*") > 1, sample_stddev(daily_return) * sqrt_days)
    downside_deviation = (
        F.sqrt(F.avg(F.least(daily_return, F.lit(0.0)) ** 2)) * sqrt_days
    )
    returns = (
        with_drawdown(closes)
        .withColumn("daily_return", past_return())
        .filter(daily_return.isNotNull())
    )
    return returns.groupBy("symbol").agg(
        F.count("*").alias("n_days"),
        annual_return.alias("annual_return"),
        volatility.alias("annual_volatility"),
        F.try_divide(annual_return, volatility).alias("sharpe"),
        F.try_divide(annual_return, downside_deviation).alias("sortino"),
        F.min("drawdown").alias("max_drawdown"),
    )


def beta(returns: DataFrame, market: DataFrame | None = None) -> DataFrame:
    """Regress each symbol's returns on the market for slope ``beta`` and intercept ``alpha``.

    Both are null if the market return is constant over the ``n_days`` overlapping days. See
    :func:`with_market_return` for ``market``.
    """
    x, y = "market_return", "daily_return"
    by_symbol = with_market_return(returns, market).groupBy("symbol")
    return by_symbol.agg(
        F.count(x).alias("n_days"),
        F.when(has_variation(x), F.regr_slope(y, x)).alias("beta"),
        F.when(has_variation(x), F.regr_intercept(y, x)).alias("alpha"),
    )


def rolling_beta(returns: DataFrame, n: int = 60) -> DataFrame:
    """Compute the market ``beta`` and correlation ``r`` over a rolling window of ``n`` returns."""
    x = F.col("market_return")
    y = F.col("daily_return")
    sum_exprs = {"x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}
    joined = with_market_return(returns)
    return_cols = ["market_return", "daily_return"]
    rolling_sums = trailing_row_sums(
        joined, ["symbol"], "trade_date", n, sum_exprs, centred=return_cols
    )

    def comoment(a: str, b: str) -> Column:
        """Return the central co-moment, which is exactly zero if either variable is constant."""
        return F.col(a + b) - F.col(a) * F.col(b) / n

    slope = F.try_divide(comoment("x", "y"), comoment("x", "x"))
    r = F.try_divide(
        comoment("x", "y"), F.sqrt(comoment("x", "x")) * F.sqrt(comoment("y", "y"))
    )
    return rolling_sums.select(
        *DAILY_KEYS, slope.alias("beta"), clamp(r, F.lit(-1), F.lit(1)).alias("r")
    )


def value_at_risk(returns: DataFrame, n: int = 100, tail_size: int = 5) -> DataFrame:
    """Compute historical VaR from the previous ``n`` returns and flag days that ``breached`` it.

    ``value_at_risk`` is the smallest of the ``tail_size`` worst losses, and ``shortfall`` is their
    mean (expected shortfall).
    """
    prior_returns = F.collect_list("daily_return").over(
        history_window().rowsBetween(-n, -1)
    )
    threshold = F.col("worst")[tail_size - 1]
    return (
        returns.withColumn("earlier", prior_returns)
        .filter(F.size("earlier") == n)
        .withColumn("worst", F.slice(F.sort_array("earlier"), 1, tail_size))
        .select(
            *DAILY_KEYS,
            "daily_return",
            (0 - threshold).alias("value_at_risk"),
            (0 - sum(F.col("worst")[i] for i in range(tail_size)) / tail_size).alias(
                "shortfall"
            ),
            (F.col("daily_return") < threshold).alias("breached"),
        )
    )
