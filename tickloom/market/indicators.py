"""Technical indicators for daily series, computed without look-ahead."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.smoothing import exponential_moving_average
from tickloom.market.prices import (
    DAILY_KEYS,
    history_window,
    pack_series,
    position,
    expanding_window,
    trailing_window,
    unpack_series,
)

EXCESS_UNIT = 2.0**32


def rolling_stats(series: DataFrame, column: str, n: int) -> DataFrame:
    """Add ``mean_<n>``, sample ``stddev_<n>``, ``min_<n>`` and ``max_<n>`` of the last ``n`` rows.

    The statistics are null unless the window contains ``n`` non-null values.
    """
    is_full_window = F.count(column).over(trailing_window(n)) == n
    aggregates = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    return series.withColumns(
        {
            f"{name}_{n}": F.when(
                is_full_window, aggregate(column).over(trailing_window(n))
            )
            for name, aggregate in aggregates.items()
        }
    )


def truncated_ewma(series: DataFrame, column: str, decay: float, n: int) -> DataFrame:
    """Add ``ewma``, the mean of the last ``n`` rows weighted by ``decay ** age``.

    ``n_used`` is the number of values averaged, which may be less than ``n``.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    value = F.col(column)
    # Average deviations from the current value so that a constant series has no rounding error.
    deviation_sum = F.aggregate(
        "_recent", F.lit(0.0), lambda acc, x: acc * decay + (x - value)
    )
    weight_sum = (1 - F.pow(F.lit(decay), "n_used")) / (1 - decay)
    return (
        series.withColumn("_recent", F.collect_list(column).over(trailing_window(n)))
        .withColumn("n_used", F.size("_recent"))
        .select(
            *series.columns,
            (value + F.try_divide(deviation_sum, weight_sum)).alias("ewma"),
            "n_used",
        )
    )


def moving_average_crossings(
    closes: DataFrame, fast: int = 5, slow: int = 20
) -> DataFrame:
    """Return the days when the ``fast`` moving average crosses above (``up``) or below ``slow``.

    Closes are rounded to cents and summed as decimals, so that equal averages compare equal. Values
    of 1e30 or more overflow the decimal type and are summed separately as doubles.
    """
    decimal_close = F.col("close").try_cast("decimal(32,2)")
    is_above = F.col("above")
    # Dividing by a power of two is exact, and keeps the sums of the largest doubles finite.
    scaled_overflow = F.when(
        decimal_close.isNull(), F.col("close") / EXCESS_UNIT
    ).otherwise(0.0)
    rolling_sums = {}
    for name, n in (("fast", fast), ("slow", slow)):
        rolling_sums[name] = F.col("cumulative") - F.lag("cumulative", n, 0).over(
            history_window()
        )
        rolling_sums[f"{name}_excess"] = F.sum("excess").over(trailing_window(n))

    def scaled_spread(suffix: str) -> Column:
        return F.col(f"fast{suffix}") * slow - F.col(f"slow{suffix}") * fast

    def moving_average(name: str, n: int) -> Column:
        return (
            F.col(name).cast("double") / n + F.col(f"{name}_excess") / n * EXCESS_UNIT
        )

    return (
        closes.withColumn("excess", scaled_overflow)
        .withColumns(
            {
                "cumulative": F.sum(decimal_close).over(expanding_window()),
                "position": position(),
            }
        )
        .withColumns(rolling_sums)
        .filter(F.col("position") >= slow)
        .withColumn(
            "above",
            scaled_spread("").cast("double") / EXCESS_UNIT + scaled_spread("_excess")
            > 0,
        )
        .withColumn("crossed", is_above != F.lag(is_above).over(history_window()))
        .filter("crossed")
        .select(
            *DAILY_KEYS,
            F.when(is_above, "up").otherwise("down").alias("direction"),
            moving_average("fast", fast).alias("fast"),
            moving_average("slow", slow).alias("slow"),
        )
    )


def macd(
    closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute full-history fast and slow EMAs, their difference (``macd``) and its signal line."""
    fast_col, slow_col = f"ema_{fast}", f"ema_{slow}"
    packed = (
        pack_series(closes, "close")
        .withColumn(fast_col, exponential_moving_average("close", 2 / (fast + 1)))
        .withColumn(slow_col, exponential_moving_average("close", 2 / (slow + 1)))
        .withColumn("macd", F.zip_with(fast_col, slow_col, lambda a, b: a - b))
        .withColumn("signal_line", exponential_moving_average("macd", 2 / (signal + 1)))
    )
    return unpack_series(packed, fast_col, slow_col, "macd", "signal_line")


def relative_strength(closes: DataFrame, n: int = 14) -> DataFrame:
    """Compute Wilder's ``rsi``, ``avg_gain`` and ``avg_loss``; null on a symbol's first ``n`` rows.

    The averages are seeded with the simple mean of ``n`` changes, then smoothed with alpha = 1/n.
    """
    price_change = F.col("close") - F.lag("close").over(history_window())
    zero = F.lit(0.0)
    changes = closes.withColumns(
        {
            "gain": F.greatest(zero, price_change),
            "loss": F.greatest(zero, -price_change),
        }
    )

    def wilder_average(column: str) -> Column:
        seed = (
            F.aggregate(F.slice(column, 2, n), F.lit(0.0), lambda acc, x: acc + x) / n
        )
        averages = exponential_moving_average(
            F.concat(F.array(seed), F.slice(column, n + 2, F.size(column))), 1 / n
        )
        warm_up = F.array_repeat(F.lit(None).cast("double"), n)
        return F.slice(F.concat(warm_up, averages), 1, F.size(column))

    packed = pack_series(changes, "gain", "loss").withColumns(
        {"avg_gain": wilder_average("gain"), "avg_loss": wilder_average("loss")}
    )
    avg_gain = F.col("avg_gain")
    avg_loss = F.col("avg_loss")
    rsi = 100 * F.try_divide(avg_gain, avg_gain + avg_loss)
    return unpack_series(packed, "avg_gain", "avg_loss").withColumn("rsi", rsi)
