"""Clean raw daily prices and compute daily series and returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numeric import relative_change, is_finite, is_positive
from tickloom.market.bars import OHLCV, PRICE_COLUMNS
from tickloom.session import materialize

DAILY_KEYS = ("symbol", "trade_date")
RAW_COLUMN_NAMES = {name: f"{name}_px" for name in PRICE_COLUMNS} | {"volume": "volume"}


def history_window() -> WindowSpec:
    """Return a per-symbol window ordered by date. Offsets count rows, not calendar days."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def trailing_window(n: int) -> WindowSpec:
    """Return a per-symbol window over the current row and the ``n - 1`` preceding rows."""
    return history_window().rowsBetween(1 - n, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a per-symbol window over the current row and all preceding rows."""
    return history_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def position() -> Column:
    """Return the 1-based row number within each symbol, ordered by date."""
    return F.row_number().over(history_window())


def past_return(periods: int = 1) -> Column:
    """Compute the close-to-close return over the last ``periods`` rows."""
    return relative_change("close", F.lag("close", periods).over(history_window()))


def next_return() -> Column:
    """Compute the forward return from the current close to the symbol's next close."""
    return relative_change(F.lead("close").over(history_window()), "close")


def pack_series(series: DataFrame, *columns: str) -> DataFrame:
    """Collect ``trade_date`` and ``columns`` into date-ordered arrays, one row per symbol.

    Each array has one element per date, so its length is bounded by the number of trading days.
    """
    names = ("trade_date", *columns)
    sorted_rows = F.sort_array(F.collect_list(F.struct(*names)))
    packed = series.groupBy("symbol").agg(sorted_rows.alias("rows"))
    return packed.select("symbol", *[F.col("rows")[name].alias(name) for name in names])


def unpack_series(packed: DataFrame, *columns: str) -> DataFrame:
    """Explode the arrays from :func:`pack_series` back into one row per symbol and date."""
    return packed.select("symbol", F.inline(F.arrays_zip("trade_date", *columns)))


def get_latest_downloads(daily_prices: DataFrame) -> DataFrame:
    """Return the latest download per symbol and date as an unvalidated ``OHLCV`` bar."""
    return daily_prices.groupBy(*DAILY_KEYS).agg(
        *[F.max_by(RAW_COLUMN_NAMES[name], "record_id").alias(name) for name in OHLCV]
    )


def get_valid_bars(
    daily_prices: DataFrame, needing: Sequence[str] = PRICE_COLUMNS
) -> DataFrame:
    """Return the latest bars whose price columns in ``needing`` are all finite and positive.

    If the latest download is invalid, the day is dropped with no fallback to an older download.
    """
    bars = get_latest_downloads(daily_prices)
    for name in needing:
        bars = bars.filter(is_positive(name))
    return bars


def daily_closes(daily_prices: DataFrame) -> DataFrame:
    """Return the valid ``close`` prices by symbol and date."""
    return get_valid_bars(daily_prices, needing=["close"]).select(*DAILY_KEYS, "close")


def daily_returns(closes: DataFrame) -> DataFrame:
    """Compute ``daily_return`` by symbol and date, dropping each symbol's first row."""
    returns = closes.select(*DAILY_KEYS, past_return().alias("daily_return"))
    return returns.filter(F.isnotnull("daily_return"))


def with_returns(closes: DataFrame, periods: Sequence[int] = (1,)) -> DataFrame:
    """Add the ``k``-row returns ``simple_<k>`` and ``log_<k>`` for each ``k`` in ``periods``."""
    return_cols = {}
    for period in periods:
        gross_return = F.try_divide(
            "close", F.lag("close", period).over(history_window())
        )
        return_cols |= {
            f"simple_{period}": gross_return - 1,
            f"log_{period}": F.log(gross_return),
        }
    return closes.withColumns(return_cols)


def with_market_return(
    returns: DataFrame, market: DataFrame | None = None
) -> DataFrame:
    """Add ``market_return``, the mean ``daily_return`` of ``market`` on each date.

    ``market`` can be an index or any set of stocks, and defaults to ``returns``.
    """
    if market is None:
        returns = market = materialize(returns)
    market_returns = market.groupBy("trade_date").agg(
        F.avg("daily_return").alias("market_return")
    )
    # Safe to broadcast: there is one row per date, regardless of the number of symbols.
    return returns.join(F.broadcast(market_returns), "trade_date", "left")


def _aggregate_corporate_actions(actions: DataFrame) -> DataFrame:
    """Sum the per-share ``cash`` and ``bonus`` of completed actions by symbol and ex-date."""
    completed = actions.filter(
        (F.col("stage") == "done") & F.isnotnull("ex_date")
    ).select(
        "action_id",
        "symbol",
        F.col("ex_date").alias("trade_date"),
        F.coalesce("cash_per_share", F.lit(0.0)).alias("cash"),
        F.coalesce("bonus_ratio", F.lit(0.0)).alias("bonus"),
    )
    is_valid = is_finite("cash") & is_finite("bonus") & (F.least("cash", "bonus") >= 0)
    grouped = completed.filter(is_valid).distinct().groupBy(*DAILY_KEYS)
    return grouped.agg(F.sum("cash").alias("cash"), F.sum("bonus").alias("bonus"))


def adjust_closes(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust closes for dividends and bonus shares, adding ``factor`` and ``adj_close``.

    Each action scales all earlier closes by ``(p - cash) / (p * (1 + bonus))``, where ``p`` is the
    last close before its ex-date. The action is ignored if ``p`` is missing or ``p <= cash``.
    """
    timeline = closes.unionByName(
        _aggregate_corporate_actions(actions), allowMissingColumns=True
    )
    is_close = F.col("is_close")
    prev_close = F.col("before")
    cash = F.col("cash")
    window = Window.partitionBy("symbol").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A corporate action takes effect before the close on its ex-date.
    forward_window = window.orderBy("trade_date", is_close)
    backward_window = window.orderBy(F.desc("trade_date"), is_close.desc())
    ratio = F.when(
        prev_close > cash, (prev_close - cash) / (prev_close * (1 + F.col("bonus")))
    ).otherwise(1.0)
    return (
        timeline.withColumn("is_close", F.isnotnull("close"))
        .withColumn("before", F.last("close", ignorenulls=True).over(forward_window))
        .withColumn("factor", F.product(ratio).over(backward_window))
        .filter(is_close)
        .select(
            *DAILY_KEYS,
            "close",
            "factor",
            (F.col("close") * F.col("factor")).alias("adj_close"),
        )
    )
