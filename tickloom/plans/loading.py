"""Queries that ingest raw downloads into tables and return the written data."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import ingest, memberships, price_history
from tickloom.plans import TRAIN_TEST_CUTOFF
from tickloom.session import new_scratch_path
from tickloom.sources.catalog import table_path


def load_export_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fully valid export files and report each file's status and first invalid line."""
    exports_path = table_path(data_dir, "export_lines")
    return ingest.load_exports_strict(
        spark, exports_path, new_scratch_path(spark, "strict-exports")
    )


def load_exports_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each export line as a typed record, or quarantine it with the rule it failed."""
    exports_path = table_path(data_dir, "export_lines")
    return ingest.load_exports_with_quarantine(
        spark, exports_path, new_scratch_path(spark, "exports")
    )


def load_saved_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily closes from saved price API responses."""
    responses_path = table_path(data_dir, "saved_responses")
    return ingest.load_responses(
        spark, responses_path, new_scratch_path(spark, "responses")
    )


def merge_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into the price history and return the merged table."""
    prices_path = table_path(data_dir, "daily_prices")
    exports_path = table_path(data_dir, "export_lines")
    return price_history.merge_price_history(
        spark, prices_path, exports_path, new_scratch_path(spark, "history")
    )


def convert_table_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the instruments table through Parquet, CSV and JSON, partitioned by venue."""
    instruments_path = table_path(data_dir, "instruments")
    return ingest.convert_formats(
        spark, instruments_path, new_scratch_path(spark, "formats"), ["venue"]
    )


def publish_checked_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid daily bars and return each bar's status and failed data quality checks."""
    tables = ("daily_prices", "instruments", "trade_calendar", "corporate_actions")
    input_paths = [table_path(data_dir, table) for table in tables]
    return price_history.publish_checked_prices(
        spark, *input_paths, new_scratch_path(spark, "checked-prices")
    )


def index_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each stock's index membership intervals incrementally over two runs."""
    weights_path = table_path(data_dir, "index_weights")
    output_path = new_scratch_path(spark, "memberships")
    memberships.update_memberships(
        spark, weights_path, output_path, through=TRAIN_TEST_CUTOFF
    )
    return memberships.update_memberships(spark, weights_path, output_path)
