"""Queries that run a streaming job over the currently available files and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import credit
from tickloom.plans import TRAIN_TEST_CUTOFF
from tickloom.session import new_scratch_path
from tickloom.sources.catalog import table_path
from tickloom.sources.files import read_table
from tickloom.streaming import archive, live_tables, scoring, surveillance, windows


def _new_stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    base_dir = new_scratch_path(spark, label)
    return f"{base_dir}/output", f"{base_dir}/checkpoint"


def stream_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute bars finalized by the tick stream's one-hour watermark."""
    ticks_path = table_path(data_dir, "trade_ticks")
    output_path, checkpoint = _new_stream_paths(spark, "minute-bars")
    windows.stream_bars(spark, ticks_path, output_path, checkpoint).awaitTermination()
    return read_table(spark, output_path, schema=windows.BAR_SCHEMA)


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics for finalized 30-minute windows that slide every 10 minutes."""
    ticks_path = table_path(data_dir, "trade_ticks")
    output_path, checkpoint = _new_stream_paths(spark, "sliding-stats")
    windows.stream_sliding_stats(
        spark, ticks_path, output_path, checkpoint
    ).awaitTermination()
    return read_table(spark, output_path, schema=windows.WINDOW_STATS_SCHEMA)


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's finalized trade bursts (session windows with a one-minute gap)."""
    ticks_path = table_path(data_dir, "trade_ticks")
    output_path, checkpoint = _new_stream_paths(spark, "trade-bursts")
    windows.stream_trade_bursts(
        spark, ticks_path, output_path, checkpoint
    ).awaitTermination()
    return read_table(spark, output_path, schema=windows.BURST_SCHEMA)


def stream_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive clean ticks and return the archived rows."""
    ticks_path = table_path(data_dir, "trade_ticks")
    quarantine_path = new_scratch_path(spark, "tick-quarantine")
    output_path, checkpoint = _new_stream_paths(spark, "tick-archive")
    archive.stream_tick_archive(
        spark, ticks_path, output_path, quarantine_path, checkpoint
    ).awaitTermination()
    return read_table(spark, output_path, schema=archive.ARCHIVE_SCHEMA)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each symbol."""
    quotes_path = table_path(data_dir, "book_quotes")
    output_path, checkpoint = _new_stream_paths(spark, "latest-quotes")
    live_tables.stream_latest_quotes(
        spark, quotes_path, output_path, checkpoint
    ).awaitTermination()
    latest_quotes = live_tables.open_latest_quotes_table(spark, output_path).read()
    return latest_quotes.select(
        "symbol", "quote_id", "ts", "bid", "ask", "bid_size", "ask_size"
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for stocks that traded at least 10% above or below their last stored close."""
    ticks_path = table_path(data_dir, "trade_ticks")
    prices_path = table_path(data_dir, "daily_prices")
    output_path, checkpoint = _new_stream_paths(spark, "price-alerts")
    live_tables.stream_price_alerts(
        spark, ticks_path, prices_path, output_path, checkpoint
    ).awaitTermination()
    return live_tables.open_alerts_table(spark, output_path).read()


def stream_trades_outside_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades outside the bid-ask spread, up to the one-hour watermark of both streams."""
    ticks_path = table_path(data_dir, "trade_ticks")
    quotes_path = table_path(data_dir, "book_quotes")
    output_path, checkpoint = _new_stream_paths(spark, "outside-quote")
    query = surveillance.stream_trades_outside_quote(
        spark, ticks_path, quotes_path, output_path, checkpoint
    )
    query.awaitTermination()
    return read_table(spark, output_path, schema=surveillance.REPORT_SCHEMA).drop(
        "trade_date"
    )


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a credit spread model, then use it to score the stream of credit reviews."""
    reviews_path = table_path(data_dir, "credit_reviews")
    model_path = new_scratch_path(spark, "spread-trees")
    output_path, checkpoint = _new_stream_paths(spark, "scored-reviews")
    credit.train_spread_model(spark, reviews_path, model_path, TRAIN_TEST_CUTOFF)
    query = scoring.stream_score_reviews(
        spark,
        reviews_path,
        model_path,
        output_path,
        checkpoint,
        since=TRAIN_TEST_CUTOFF,
    )
    query.awaitTermination()
    return read_table(spark, output_path, schema=scoring.SCORE_SCHEMA)
