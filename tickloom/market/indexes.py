"""Daily weighted index levels and market breadth by sector."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_positive
from tickloom.market.prices import history_window, position
from tickloom.operators.lookup import LookupTable

CONSTITUENT_LIST_KEYS = ("index_code", "effective_on")


def with_sector(series: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add each symbol's ``sector`` to a daily series; it is null for an unknown symbol."""
    return series.join(instruments.select("symbol", "sector"), "symbol", "left")


def _get_constituents(weights: DataFrame) -> DataFrame:
    """Return constituents with a valid weight, along with their list's ``replaced_on`` date."""
    version_window = Window.partitionBy("index_code").orderBy("effective_on")
    list_versions = weights.select(*CONSTITUENT_LIST_KEYS).distinct()
    effective_periods = list_versions.withColumn(
        "replaced_on", F.lead("effective_on").over(version_window)
    )
    return LookupTable(effective_periods, CONSTITUENT_LIST_KEYS).attach(
        weights.filter(is_positive("weight")).distinct()
    )


def index_levels(
    returns: DataFrame, weights: DataFrame, base: float = 1000.0
) -> DataFrame:
    """Compute each index's daily return and its level, compounded from ``base``.

    The index return is the weighted mean over that day's constituents that have a return.
    """
    trade_date = F.col("trade_date")
    weight = F.col("weight")
    is_effective = (trade_date >= F.col("effective_on")) & (
        F.isnull("replaced_on") | (trade_date < F.col("replaced_on"))
    )
    index_returns = (
        returns.join(_get_constituents(weights), "symbol")
        .filter(is_effective)
        .groupBy("index_code", "trade_date")
        .agg(
            F.count("*").alias("n_members"),
            (F.sum(weight * F.col("daily_return")) / F.sum(weight)).alias(
                "index_return"
            ),
        )
    )
    cumulative_window = Window.partitionBy("index_code").orderBy("trade_date")
    growth = F.product(1 + F.col("index_return")).over(cumulative_window)
    return index_returns.withColumn("index_level", base * growth)


def market_breadth(
    closes: DataFrame, instruments: DataFrame, lookback: int = 20
) -> DataFrame:
    """Count advancers, decliners, unchanged stocks and new highs and lows per sector and day.

    A new high or low is strictly above or below the previous ``lookback`` closes. ``advance_line``
    is the running total of advancers minus decliners.
    """
    close = F.col("close")
    previous_close = F.col("previous")
    lookback_window = history_window().rowsBetween(-lookback, -1)
    with_history = closes.withColumns(
        {
            "previous": F.lag(close).over(history_window()),
            "seasoned": position() > lookback,
            "highest": F.max(close).over(lookback_window),
            "lowest": F.min(close).over(lookback_window),
        }
    ).filter(previous_close.isNotNull())
    daily_counts = (
        with_sector(with_history, instruments)
        .groupBy("sector", "trade_date")
        .agg(
            F.count_if(close > previous_close).alias("n_up"),
            F.count_if(close < previous_close).alias("n_down"),
            F.count_if(close == previous_close).alias("n_flat"),
            F.count_if(F.col("seasoned") & (close > F.col("highest"))).alias(
                "n_new_highs"
            ),
            F.count_if(F.col("seasoned") & (close < F.col("lowest"))).alias(
                "n_new_lows"
            ),
        )
    )
    cumulative_window = Window.partitionBy("sector").orderBy("trade_date")
    return daily_counts.withColumn(
        "advance_line", F.sum(F.col("n_up") - F.col("n_down")).over(cumulative_window)
    )
