"""Jobs that merge new exports into the daily price history and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.ingest import checked_export_lines
from tickloom.market.bars import OHLCV
from tickloom.market.price_checks import QUALITY_FLAGS, validate_prices
from tickloom.market.prices import DAILY_KEYS, get_latest_downloads
from tickloom.session import materialize
from tickloom.sources.catalog import read_raw
from tickloom.sources.exports import is_valid
from tickloom.sources.files import write_table
from tickloom.sources.versioned import VersionedTable

# line_id tracks the export line that last updated a bar, so older lines cannot overwrite it.
HISTORY_SCHEMA = """
    symbol string, trade_date date, open double, high double, low double, close double,
    volume bigint, origin string, line_id bigint, month date"""


def merge_price_history(
    spark: SparkSession, prices: str, exports: str, table: str
) -> DataFrame:
    """Upsert the valid lines of CSV exports into the price history, and return its rows.

    A new table is seeded with the latest download per symbol and date in ``prices``. A bar's
    ``origin`` is ``kept``, ``replaced`` or ``inserted`` relative to that initial load. Only affected
    month partitions are rewritten, and the job is idempotent, even after an interrupted run.
    """
    month = F.trunc("trade_date", "month")
    history = VersionedTable(spark, table, HISTORY_SCHEMA, partition_by="month")
    if not history.exists:
        seed_df = get_latest_downloads(read_raw(spark, prices, "daily_prices"))
        null_line_id = F.lit(None).cast("bigint")
        history.replace(
            seed_df.withColumns(
                {"origin": F.lit("kept"), "line_id": null_line_id, "month": month}
            )
        )
    valid_lines = checked_export_lines(spark, exports).filter(is_valid())
    changes = _get_latest_bars(
        valid_lines.withColumns({"origin": F.lit("inserted"), "month": month})
    )
    history.upsert(changes, _get_latest_bars)
    return history.read().drop("line_id", "month")


def _get_latest_bars(versions: DataFrame) -> DataFrame:
    recency = F.coalesce("line_id", F.lit(-(2**63)))
    origin = (
        F.when(F.count("line_id") == 0, "kept")
        .when(F.every(F.col("origin") == "inserted"), "inserted")
        .otherwise("replaced")
    )
    return versions.groupBy(*DAILY_KEYS, "month").agg(
        *[F.max_by(name, recency).alias(name) for name in (*OHLCV, "line_id")],
        origin.alias("origin"),
    )


def publish_checked_prices(
    spark: SparkSession,
    prices: str,
    instruments: str,
    calendar: str,
    actions: str,
    output: str,
) -> DataFrame:
    """Validate daily bars against listings, calendar and corporate actions; return all results.

    Valid bars are written unchanged to ``output/published``, and invalid bars to
    ``output/quarantine`` with a flag per check. A rerun overwrites both, since a new download can
    change any validation result.
    """
    checked = materialize(
        validate_prices(
            read_raw(spark, prices, "daily_prices"),
            read_raw(spark, instruments, "instruments"),
            read_raw(spark, calendar, "trade_calendar"),
            read_raw(spark, actions, "corporate_actions"),
        )
    )
    valid = checked.filter("published").drop(*QUALITY_FLAGS)
    invalid = checked.filter("NOT published")
    write_table(valid.drop("published"), f"{output}/published", overwrite=True)
    write_table(invalid.drop("published"), f"{output}/quarantine", overwrite=True)
    return checked.select(*DAILY_KEYS, "record_id", *QUALITY_FLAGS, "published")
