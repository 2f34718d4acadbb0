"""Queries on trades and quotes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numeric import sum_or_zero
from tickloom.jobs import bar_tables
from tickloom.market import bars, execution, feed_quality
from tickloom.market.ticks import (
    JsonField,
    clean_ticks,
    deduplicate_ticks,
    normalize_ticks,
    trade_value,
)
from tickloom.operators.cleaning import clip_outliers, impute
from tickloom.operators.profiling import profile
from tickloom.operators.summaries import histogram, pivot_table, summarize
from tickloom.session import materialize, new_scratch_path
from tickloom.sources.catalog import load, table_path

MAX_QUOTE_AGE = timedelta(minutes=5)
SESSION_HOURS = (9, 10, 11, 13, 14, 15)
AUDITED_WAIT_SECONDS = (0, 10, 60, 600, 3600, 86400)


def _load_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ticks(load(spark, data_dir, "trade_ticks"), "volume")


def daily_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store daily bars with the daily return and five-day moving average close."""
    ticks_path = table_path(data_dir, "trade_ticks")
    return bar_tables.build_daily_bars(
        spark, ticks_path, new_scratch_path(spark, "daily-bars")
    )


def refresh_bars_nightly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars in two incremental runs; the second corrects for late-arriving ticks."""
    ticks_path = table_path(data_dir, "trade_ticks")
    output_path = new_scratch_path(spark, "nightly-bars")
    date_bounds = [
        F.coalesce(F.to_date(agg("received_at")), F.current_date())
        for agg in (F.min, F.max)
    ]
    start, end = load(spark, data_dir, "trade_ticks").agg(*date_bounds).first()
    bar_tables.refresh_daily_bars(
        spark, ticks_path, output_path, through=start + (end - start) // 2
    )
    return bar_tables.refresh_daily_bars(spark, ticks_path, output_path, through=end)


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1-, 5-, 30- and 60-minute bars with the volume-weighted average price (VWAP)."""
    return bars.build_multi_interval_bars(_load_trades(spark, data_dir), [1, 5, 30, 60])


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten bars of roughly equal volume per symbol and day."""
    return bars.build_volume_bars(_load_trades(spark, data_dir), per_day=10)


def hourly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each clock hour."""
    hourly_bars = bars.build_time_bars(
        _load_trades(spark, data_dir), timedelta(hours=1)
    )
    return bars.top_movers(hourly_bars, 10).withColumnRenamed("ts", "hour_start")


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility per symbol from five-minute returns."""
    return bars.realized_volatility(
        bars.build_time_bars(_load_trades(spark, data_dir), timedelta(minutes=5))
    )


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left as-of join each trade to the prevailing quote, with a five-minute tolerance."""
    ticks = load(spark, data_dir, "trade_ticks")
    quotes = load(spark, data_dir, "book_quotes")
    matched = execution.match_quotes(ticks, quotes, MAX_QUOTE_AGE)
    return matched.select(
        "seq", "symbol", "ts", "price", "quote_id", "quote_ts", "bid", "ask"
    )


def effective_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quoted spread, effective spread and net buy volume per symbol."""
    ticks = load(spark, data_dir, "trade_ticks")
    quotes = load(spark, data_dir, "book_quotes")
    return execution.effective_spreads(ticks, quotes, MAX_QUOTE_AGE)


def time_weighted_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily mean spread, weighted by quote duration."""
    return execution.time_weighted_spreads(
        load(spark, data_dir, "book_quotes"), MAX_QUOTE_AGE
    )


def trailing_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the symbol's trailing five-minute VWAP to each trade."""
    return execution.trailing_vwap(
        load(spark, data_dir, "trade_ticks"), timedelta(minutes=5)
    )


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of duplicate, rejected, clean and suspect ticks."""
    ticks = load(spark, data_dir, "trade_ticks")
    instruments = load(spark, data_dir, "instruments")
    return feed_quality.build_quality_report(ticks, instruments)


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late ticks that one-minute bars would drop at watermark delays from zero to one day."""
    delays = [timedelta(seconds=seconds) for seconds in AUDITED_WAIT_SECONDS]
    return feed_quality.audit_late_ticks(load(spark, data_dir, "trade_ticks"), delays)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade prices that differ from the symbol's daily median by a factor of three or more."""
    return feed_quality.detect_price_spikes(load(spark, data_dir, "trade_ticks"))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trading activity by day, venue and sector, with subtotals and a grand total."""
    grouped = _load_trades(spark, data_dir).groupBy(
        "symbol", F.to_date("ts").alias("trade_date")
    )
    daily_totals = grouped.agg(
        F.count("*").alias("n_ticks"),
        sum_or_zero("volume").alias("volume"),
        sum_or_zero(trade_value()).alias("turnover"),
    )
    instruments = load(spark, data_dir, "instruments").select(
        "symbol", "venue", "sector"
    )
    measures = {
        "n_ticks": F.sum("n_ticks"),
        "n_symbols": F.count_distinct("symbol"),
        "volume": F.sum("volume"),
        "turnover": F.sum("turnover"),
    }
    enriched = daily_totals.join(instruments, "symbol", "left")
    return summarize(
        enriched, ["trade_date", "venue", "sector"], measures, totals="rollup"
    )


def pivot_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each symbol's daily volume into one column per trading hour."""
    trades = _load_trades(spark, data_dir).withColumns(
        {"trade_date": F.to_date("ts"), "hour": F.hour("ts")}
    )
    hour_columns = {hour: f"h{hour:02d}" for hour in SESSION_HOURS}
    return pivot_table(
        trades, ["symbol", "trade_date"], "hour", hour_columns, F.sum("volume")
    )


def trade_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades by value in bins of 5,000 up to 200,000, plus underflow and overflow bins."""
    values = deduplicate_ticks(
        load(spark, data_dir, "trade_ticks"), trade_value().alias("trade_value")
    )
    counts = histogram(values, "trade_value", low=0, high=200_000, bins=40)
    return counts.withColumnRenamed("n_rows", "n_ticks")


def clip_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip trade volumes to each symbol's exact 1st and 99th percentiles."""
    sizes = materialize(
        deduplicate_ticks(load(spark, data_dir, "trade_ticks"), "symbol", "volume")
    )
    return clip_outliers(sizes, "volume", by=["symbol"]).drop(
        "lower_bound", "upper_bound"
    )


def approx_clip_trade_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip trade values to each symbol's approximate 1st and 99th percentiles."""
    ticks = load(spark, data_dir, "trade_ticks")
    values = deduplicate_ticks(ticks, "symbol", trade_value().alias("trade_value"))
    return clip_outliers(materialize(values), "trade_value", by=["symbol"], exact=False)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quotes and impute missing sizes with each symbol's approximate median."""
    size_cols = ["bid_size", "ask_size"]
    quotes = (
        load(spark, data_dir, "book_quotes")
        .select("quote_id", "symbol", *size_cols)
        .distinct()
    )
    imputed = impute(
        materialize(quotes), size_cols, "median", by=["symbol"], exact=False
    )
    return imputed.withColumnsRenamed(
        {"bid_size_filled": "bid_filled", "ask_size_filled": "ask_filled"}
    )


def approx_profile_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw ticks in one pass, with approximate distinct counts and quartiles."""
    columns = ["seq", "symbol", "ts", "price", "volume", "side"]
    ticks = load(spark, data_dir, "trade_ticks")
    column_stats = profile(ticks, columns, exact=False, identifiers=["seq"])
    return column_stats.withColumnRenamed("n_distinct", "approx_distinct").drop(
        "mean", "stddev"
    )


def map_events_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the event log to the tick schema so that tick operators can process it."""
    mapping = {
        "symbol": "event_type",
        "ts": "ts",
        "seq": "event_id",
        "price": "value",
        "volume": JsonField("props", "k"),
    }
    return normalize_ticks(load(spark, data_dir, "events"), mapping)
