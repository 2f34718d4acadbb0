"""Loaders for the daily time series shared by many queries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.market.calendar import tradable_prices
from tickloom.market.prices import daily_closes, daily_returns, get_valid_bars
from tickloom.sources.catalog import load


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each stock's daily bars where all four OHLC prices are valid."""
    return get_valid_bars(load(spark, data_dir, "daily_prices"))


def load_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each stock's valid daily closing prices."""
    return daily_closes(load(spark, data_dir, "daily_prices"))


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each stock's returns between consecutive valid closes."""
    return daily_returns(load_closes(spark, data_dir))


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each stock's closes on trading days, with ``price`` adjusted for corporate actions."""
    actions = load(spark, data_dir, "corporate_actions")
    calendar = load(spark, data_dir, "trade_calendar")
    return tradable_prices(load_closes(spark, data_dir), actions, calendar)
