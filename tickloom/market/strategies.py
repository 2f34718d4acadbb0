"""Per-symbol backtests of path-dependent trading strategies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import relative_change
from tickloom.market.prices import history_window, pack_series, position

# Round ratios before comparing, so floating-point error in adjusted prices cannot trigger a signal.
RATIO_DECIMALS = 10


def trailing_stop_trades(
    prices: DataFrame, lookback: int = 20, stop_ratio: float = 0.9
) -> DataFrame:
    """Backtest a breakout strategy with a trailing stop and return its trades.

    Buys above the high of the previous ``lookback`` prices and sells at ``stop_ratio`` of the peak.
    Orders fill at the symbol's next ``price``, before that day's signals are evaluated. An open
    position has a null exit, and its ``trade_return`` is marked to the last price.
    """
    prior_high = F.max("price").over(history_window().rowsBetween(-lookback, -1))
    is_breakout = (position() > lookback) & (
        F.round(F.col("price") / prior_high, RATIO_DECIMALS) > 1
    )
    packed = pack_series(
        prices.withColumn("breaks_out", is_breakout), "price", "breaks_out"
    )
    days = F.arrays_zip("trade_date", "price", "breaks_out")

    def make_state(fills: Column, peak: Column, has_order: Column) -> Column:
        return F.struct(
            fills.alias("fills"), peak.alias("peak"), has_order.alias("has_order")
        )

    def update_state(state: Column, day: Column) -> Column:
        in_position = state["peak"].isNotNull() != state["has_order"]
        peak = F.when(in_position, F.greatest(state["peak"], day["price"]))
        is_stopped_out = F.round(day["price"] / peak, RATIO_DECIMALS) <= stop_ratio
        fills = F.when(state["has_order"], F.array_append(state["fills"], day))
        has_order = F.when(in_position, is_stopped_out).otherwise(day["breaks_out"])
        return make_state(fills.otherwise(state["fills"]), peak, has_order)

    initial_state = make_state(
        F.slice(days, 1, 0), F.lit(None).cast("double"), F.lit(False)
    )
    backtest = packed.select(
        "symbol",
        F.element_at("price", -1).alias("last_price"),
        F.aggregate(days, initial_state, update_state)["fills"].alias("fills"),
    )
    fills = backtest.select("*", F.posexplode("fills").alias("number", "entry"))
    entry_fill = F.col("entry")
    exit_fill = F.get("fills", F.col("number") + 1)
    return fills.filter("number % 2 = 0").select(
        "symbol",
        entry_fill["trade_date"].alias("entry_date"),
        entry_fill["price"].alias("entry_price"),
        exit_fill["trade_date"].alias("exit_date"),
        exit_fill["price"].alias("exit_price"),
        relative_change(
            F.coalesce(exit_fill["price"], "last_price"), entry_fill["price"]
        ).alias("trade_return"),
    )
