"""As-of join of a trade stream to a quote stream.

A stream-stream join would pair each trade with every quote in the preceding minute, which is
quadratic for a heavily traded symbol. Instead, both streams are buffered in a table until they are
complete up to a *horizon* (a custom watermark), and trades behind it go through the batch as-of
join.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import micros, to_micros
from tickloom.market.execution import trades_outside_quote
from tickloom.market.ticks import valid_quotes, valid_ticks
from tickloom.sources.files import append_new_rows
from tickloom.streaming.horizon import HorizonJob, HorizonResult
from tickloom.streaming.runner import read_stream

REPORT_SCHEMA = """
    seq bigint, symbol string, ts timestamp_ntz, price double, quote_id bigint, bid double,
    ask double, breach string, trade_date date"""


def stream_trades_outside_quote(
    spark: SparkSession,
    ticks: str,
    quotes: str,
    output: str,
    checkpoint: str,
    max_age: timedelta = timedelta(minutes=1),
    wait: timedelta = timedelta(hours=1),
    every: timedelta | None = None,
    quarantine: str | None = None,
) -> StreamingQuery:
    """Report each trade priced outside the prevailing quote, once both feeds are ``wait`` past it.

    A quote is valid for at most ``max_age``. A new or replayed trade that arrives behind the
    horizon cannot be checked because its quotes have been evicted. It is written to
    ``quarantine``, which defaults to ``<output>-late``.
    """
    trade_stream = valid_ticks(read_stream(spark, ticks, "trade_ticks")).select(
        F.lit("trades").alias("feed"), "symbol", "ts", "seq", "price"
    )
    quote_stream = valid_quotes(read_stream(spark, quotes, "book_quotes")).select(
        F.lit("quotes").alias("feed"), "symbol", "ts", "quote_id", "bid", "ask"
    )

    is_trade = F.col("feed") == "trades"

    def detect_breaches(
        df: DataFrame, prev_horizon: int, horizon: int
    ) -> HorizonResult:
        # Every read of a batch scans both feeds' files, so keep them in a single DataFrame.
        events = df.filter(
            ~is_trade | to_micros("ts").between(prev_horizon, horizon - 1)
        )
        breaches = trades_outside_quote(events, raw_quotes=None, max_age=max_age)
        return HorizonResult(breaches.withColumn("trade_date", F.to_date("ts")))

    def quarantine_late_trades(late_rows: DataFrame) -> None:
        late_trades = (
            late_rows.filter(is_trade).select("seq", "symbol", "ts", "price").distinct()
        )
        with_date = late_trades.withColumn("trade_date", F.to_date("ts"))
        append_new_rows(
            with_date, quarantine or f"{output.rstrip('/')}-late", "seq", "trade_date"
        )

    job = HorizonJob(
        finish=detect_breaches,
        needed_from=lambda horizon: horizon - micros(max_age),
        key=["seq"],
        partition_by="trade_date",
        feeds=[is_trade, ~is_trade],
        on_late=quarantine_late_trades,
    )
    combined_stream = trade_stream.unionByName(quote_stream, allowMissingColumns=True)
    return job.start(combined_stream, wait, output, checkpoint, every)
