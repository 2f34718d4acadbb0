"""Cross-sectional factor research and backtesting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import relative_change, sum_or_zero
from tickloom.market.calendar import get_trading_days
from tickloom.market.indexes import with_sector
from tickloom.market.prices import DAILY_KEYS, history_window, next_return, past_return
from tickloom.operators.cleaning import clip_outliers, standardize
from tickloom.operators.ranking import rank_correlation, rank_cross_section
from tickloom.session import materialize


def momentum_bucket_returns(
    closes: DataFrame, months: int = 3, buckets: int = 5
) -> DataFrame:
    """Compute monthly returns of stocks bucketed by their return over the previous ``months``.

    Bucket 1 has the highest momentum. Each row holds a bucket's ``mean_return`` for the month and
    its cumulative growth factor (``compounded``).
    """
    month_window = Window.partitionBy("symbol").orderBy("month_number")

    def lagged_close(n: int) -> Column:
        return F.max("close").over(month_window.rangeBetween(-n, -n))

    monthly_closes = (
        closes.groupBy("symbol", F.trunc("trade_date", "month").alias("month_start"))
        .agg(F.max_by("close", "trade_date").alias("close"))
        .withColumn("month_number", F.year("month_start") * 12 + F.month("month_start"))
    )
    candidates = monthly_closes.select(
        "symbol",
        "month_start",
        relative_change(lagged_close(1), lagged_close(1 + months)).alias("momentum"),
        relative_change("close", lagged_close(1)).alias("outcome"),
    ).dropna()
    bucket_returns = (
        rank_cross_section(candidates, "momentum", ["month_start"], buckets=buckets)
        .groupBy("month_start", "bucket")
        .agg(F.count("*").alias("n_symbols"), F.avg("outcome").alias("mean_return"))
    )
    cumulative_window = Window.partitionBy("bucket").orderBy("month_start")
    return bucket_returns.withColumn(
        "compounded", F.product(1 + F.col("mean_return")).over(cumulative_window)
    )


def factor_rank_correlation(closes: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Compute the rank correlation of past and forward returns per day and ``lookback``."""
    factors = {f"factor_{lookback}": past_return(lookback) for lookback in lookbacks}
    wide_df = closes.withColumns({"outcome": next_return(), **factors})
    valid_df = wide_df.dropna(subset="outcome").dropna("all", subset=list(factors))
    factor_structs = [
        F.struct(
            F.lit(lookback).alias("lookback"),
            F.col(f"factor_{lookback}").alias("factor"),
        )
        for lookback in lookbacks
    ]
    correlations = rank_correlation(
        valid_df.select("trade_date", "outcome", *factors),
        "factor",
        "outcome",
        ["lookback", "trade_date"],
        unfold=F.inline(F.array(*factor_structs)),
    )
    return correlations.withColumnRenamed("n_rows", "n_symbols")


def sector_neutral_momentum(
    closes: DataFrame, instruments: DataFrame, lookback: int = 20
) -> DataFrame:
    """Winsorize momentum per day (``clipped``) and standardize it within each sector."""
    momentum = closes.select(
        *DAILY_KEYS, past_return(lookback).alias("momentum")
    ).dropna()
    momentum_with_sector = materialize(with_sector(momentum, instruments))
    clipped = clip_outliers(momentum_with_sector, "momentum", by=["trade_date"])
    scored = standardize(clipped, "clipped", "score", by=["trade_date", "sector"])
    return scored.select(*DAILY_KEYS, "sector", "momentum", "clipped", "score")


def return_bucket_holdings(
    prices: DataFrame, calendar: DataFrame, buckets: int
) -> DataFrame:
    """Build the holdings of each ``bucket`` by ranking stocks on each trading day's return.

    ``prices`` comes from :func:`~tickloom.market.calendar.tradable_prices`, and ``label`` is the
    forward return to the next trading day. A halted stock cannot be sold: it stays in its bucket
    with no return until trading resumes. A stock that never trades again is liquidated at its last
    price. No positions are opened on the last date, since they would have no holding period.
    """
    day_number = F.col("day_number")
    next_traded_day = F.col("resumed")
    returns = prices.select(
        "symbol",
        day_number,
        relative_change("price", F.lag("price").over(history_window())).alias("move"),
        relative_change(F.lead("price").over(history_window()), "price").alias(
            "outcome"
        ),
        F.coalesce(F.lead(day_number).over(history_window()), day_number + 1).alias(
            "resumed"
        ),
    ).dropna(subset="move")
    ranked = rank_cross_section(returns, "move", ["day_number"], buckets=buckets)
    last_day = ranked.agg(F.max(day_number)).first()[0]
    holdings = ranked.withColumn(
        "day_number", F.explode(F.sequence(day_number, next_traded_day - 1))
    )
    label = F.when(day_number == next_traded_day - 1, F.col("outcome")).alias("label")
    daily_holdings = holdings.filter(day_number < F.lit(last_day)).join(
        get_trading_days(calendar), "day_number"
    )
    return daily_holdings.select(*DAILY_KEYS, "bucket", label)


def backtest(holdings: DataFrame, portfolio_col: str, cost: float) -> DataFrame:
    """Backtest equal-weighted portfolios, rebalanced daily at ``cost`` per unit of value traded.

    A holding's return is its ``label`` (the next-day return), or zero if that is null. ``turnover``
    is the total change in target weights, and ``equity`` compounds the net returns from 1.
    """
    last_held_date = F.lag("trade_date").over(
        Window.partitionBy(portfolio_col, "symbol").orderBy("trade_date")
    )
    cohorts = (
        holdings.withColumn("last_held", last_held_date)
        .groupBy(portfolio_col, "trade_date", "last_held")
        .agg(F.count("*").alias("size"), sum_or_zero("label").alias("earned"))
    )
    daily_stats = cohorts.groupBy(portfolio_col, "trade_date").agg(
        F.sum("size").alias("n_held"),
        (F.sum("earned") / F.sum("size")).alias("gross_return"),
        F.max(F.struct("last_held", "size")).alias("latest"),
    )
    portfolio_window = Window.partitionBy(portfolio_col).orderBy("trade_date")
    was_held = F.col("latest.last_held") == F.lag("trade_date").over(portfolio_window)
    n_retained = F.when(was_held, F.col("latest.size")).otherwise(0)
    n_previous = F.lag("n_held").over(portfolio_window)
    # Full turnover is 2 (sell all, buy all). For each retained stock, the smaller of its old and
    # new weights is neither sold nor bought.
    turnover = F.when(
        n_previous > 0, 2 - 2 * n_retained / F.greatest("n_held", n_previous)
    ).otherwise(1.0)
    return (
        daily_stats.withColumn("turnover", turnover)
        .withColumn("net_return", F.col("gross_return") - cost * F.col("turnover"))
        .withColumn("equity", F.product(1 + F.col("net_return")).over(portfolio_window))
        .drop("latest")
    )
