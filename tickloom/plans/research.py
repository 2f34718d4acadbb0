"""Queries for cross-sectional and fundamental stock analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.market import factors, fundamentals, indexes, peers, portfolios, structure
from tickloom.market.prices import daily_returns
from tickloom.operators.ranking import rank_cross_section
from tickloom.plans.inputs import load_closes, load_prices, load_returns
from tickloom.sources.catalog import load

# Ten basis points of traded value, on both buys and sells.
TRADING_COST = 0.001


def rank_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's stocks by return and assign them to deciles."""
    returns = load_returns(spark, data_dir)
    return rank_cross_section(
        returns, "daily_return", ["trade_date"], buckets=10
    ).select(
        "trade_date",
        "symbol",
        "daily_return",
        F.col("rank").alias("return_rank"),
        F.col("bucket").alias("decile"),
    )


def backtest_return_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each daily return decile until the next close, net of trading costs."""
    calendar = load(spark, data_dir, "trade_calendar")
    holdings = factors.return_bucket_holdings(
        load_prices(spark, data_dir), calendar, buckets=10
    )
    return factors.backtest(
        holdings.withColumnRenamed("bucket", "decile"), "decile", TRADING_COST
    )


def momentum_bucket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns for quintiles of stocks ranked by prior three-month momentum."""
    return factors.momentum_bucket_returns(load_closes(spark, data_dir))


def factor_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation of 1-, 5- and 20-bar returns with next-day returns."""
    return factors.factor_rank_correlation(load_closes(spark, data_dir), [1, 5, 20])


def sector_neutral_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar momentum, winsorised per day and standardised within each sector."""
    instruments = load(spark, data_dir, "instruments")
    return factors.sector_neutral_momentum(load_closes(spark, data_dir), instruments)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and new 20-bar highs and lows per sector and day."""
    instruments = load(spark, data_dir, "instruments")
    return indexes.market_breadth(load_closes(spark, data_dir), instruments)


def index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and levels of the weighted indexes."""
    weights = load(spark, data_dir, "index_weights")
    return indexes.index_levels(load_returns(spark, data_dir), weights)


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five most correlated peers in the same industry."""
    instruments = load(spark, data_dir, "instruments")
    return peers.correlated_peers(load_returns(spark, data_dir), instruments)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components in the graph of strongly correlated stocks."""
    instruments = load(spark, data_dir, "instruments")
    return peers.comovement_groups(load_closes(spark, data_dir), instruments)


def principal_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of stock returns as daily factor series."""
    return structure.principal_factors(load_returns(spark, data_dir))


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stocks into five clusters by mean return and volatility."""
    return structure.cluster_by_risk(load_returns(spark, data_dir))


def keep_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each company's report for each period."""
    return fundamentals.get_latest_reports(load(spark, data_dir, "financial_reports"))


def trailing_year_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly and trailing twelve-month (TTM) revenue, with year-over-year growth."""
    return fundamentals.compute_ttm_revenue(load(spark, data_dir, "financial_reports"))


def point_in_time_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market cap and book-to-price from the latest report public at the time."""
    reports = load(spark, data_dir, "financial_reports")
    return fundamentals.with_valuation(load_closes(spark, data_dir), reports)


def announcement_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess returns over the market for the five days before and after each report."""
    reports = load(spark, data_dir, "financial_reports")
    return fundamentals.announcement_returns(load_returns(spark, data_dir), reports)


def minimum_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only minimum-variance portfolio weights for each industry."""
    returns = daily_returns(
        load_prices(spark, data_dir).withColumn("close", F.col("price"))
    )
    return portfolios.minimum_variance_weights(
        returns, load(spark, data_dir, "instruments")
    )
