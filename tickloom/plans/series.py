"""Time-series queries over daily stock prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.market import (
    bars,
    calendar,
    indicators,
    prices,
    risk,
    samples,
    strategies,
)
from tickloom.market.prices import DAILY_KEYS
from tickloom.ml import metrics
from tickloom.plans import TRAIN_TEST_CUTOFF
from tickloom.plans.inputs import load_bars, load_closes, load_prices, load_returns
from tickloom.sources.catalog import load


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return bars.resample(load_bars(spark, data_dir), ["week", "month"])


def align_bars_to_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align daily bars to the trading calendar, forward-filling gaps with the last close."""
    calendar_df = load(spark, data_dir, "trade_calendar")
    return calendar.align_calendar(load_bars(spark, data_dir), calendar_df)


def trading_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive trading days on which a stock has no valid close."""
    calendar_df = load(spark, data_dir, "trade_calendar")
    return calendar.trading_halts(load_closes(spark, data_dir), calendar_df)


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closing prices for dividends and bonus shares."""
    actions = load(spark, data_dir, "corporate_actions")
    return prices.adjust_closes(load_closes(spark, data_dir), actions)


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple and log returns over 1, 5 and 20 bars."""
    return prices.with_returns(load_closes(spark, data_dir), [1, 5, 20])


def rolling_close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar rolling mean, standard deviation, minimum and maximum of the close."""
    return indicators.rolling_stats(load_closes(spark, data_dir), "close", 20)


def truncated_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average of the last 30 closes with decay 0.9."""
    return indicators.truncated_ewma(
        load_closes(spark, data_dir), "close", decay=0.9, n=30
    )


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar EMAs, the MACD line and its 9-bar signal line."""
    return indicators.macd(load_closes(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return indicators.relative_strength(load_closes(spark, data_dir))


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers between the 5-bar and 20-bar moving averages of the close."""
    return indicators.moving_average_crossings(load_closes(spark, data_dir))


def running_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each close's drawdown from the running peak and the maximum drawdown to date."""
    return risk.with_drawdown(load_closes(spark, data_dir))


def risk_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk-adjusted returns per stock, accounting for dividends and bonus shares."""
    adjusted = adjusted_closes(spark, data_dir).select(
        *DAILY_KEYS, F.col("adj_close").alias("close")
    )
    return risk.risk_adjusted_returns(adjusted)


def rolling_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95% value at risk and expected shortfall from the previous 100 returns."""
    return risk.value_at_risk(load_returns(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's beta and alpha against the equal-weighted market."""
    return risk.beta(load_returns(spark, data_dir))


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's market beta over a rolling window of 60 returns."""
    return risk.rolling_beta(load_returns(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lagged close and volume features, labelled with the close five bars ahead."""
    columns, lags = ["close", "volume"], [0, 1, 2, 5]
    daily_bars = prices.get_valid_bars(
        load(spark, data_dir, "daily_prices"), needing=["close"]
    )
    lagged = samples.lag_features(daily_bars, columns, lags, target="close", horizon=5)
    features = F.array(*samples.lag_names(columns, lags)).alias("features")
    return lagged.select(*DAILY_KEYS, features, "label", "label_date")


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding windows of 20 closes, each labelled with the next close."""
    windows = samples.sequence_windows(load_closes(spark, data_dir), "close", 20)
    return windows.withColumnRenamed("sequence", "closes")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows with the close five bars ahead and split into train and test without leakage."""
    closes = load_closes(spark, data_dir)
    labelled = samples.lag_features(
        closes, columns=[], lags=[], target="close", horizon=5
    )
    return samples.time_split(labelled, TRAIN_TEST_CUTOFF)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-stock error metrics for a naive forecast that repeats the previous close."""
    previous_close = F.lag("close").over(prices.history_window())
    forecasts = load_closes(spark, data_dir).withColumn("prediction", previous_close)
    return metrics.regression_metrics(forecasts, by=["symbol"], label="close")


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades of a 20-bar breakout strategy with a 10% trailing stop."""
    return strategies.trailing_stop_trades(load_prices(spark, data_dir))
