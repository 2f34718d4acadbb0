"""Schemas, paths and readers for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import FORMATS, read_table

SCHEMAS = {
    "trade_ticks": """
        seq bigint, symbol string, ts timestamp_ntz, price double, volume bigint, side string,
        received_at timestamp_ntz""",
    "book_quotes": """
        quote_id bigint, symbol string, ts timestamp_ntz, bid double, ask double,
        bid_size bigint, ask_size bigint""",
    "daily_prices": """
        record_id bigint, symbol string, trade_date date, open_px double, high_px double,
        low_px double, close_px double, volume bigint""",
    "export_lines": "line_id bigint, file_name string, line_no int, raw_text string",
    "saved_responses": "response_id bigint, fetched_at timestamp_ntz, payload string",
    "instruments": """
        symbol string, short_name string, asset_type string, venue string, sector string,
        industry string, listed_on date, delisted_on date, overview string""",
    "trade_calendar": "cal_date date, is_open boolean",
    "corporate_actions": """
        action_id bigint, symbol string, stage string, ex_date date, cash_per_share double,
        bonus_ratio double""",
    "financial_reports": """
        report_id bigint, symbol string, period_end date, announced_on date,
        revenue decimal(18,2), net_profit decimal(18,2),
        balance struct<assets: double, equity: double, shares: bigint>""",
    "index_weights": "index_code string, effective_on date, symbol string, weight double",
    "credit_reviews": """
        review_id bigint, symbol string, reviewed_on date, sector string, auditor string,
        leverage double, liquidity double, margin double, growth double, firm_age double,
        par_value double, arrears array<double>, prior_grade string, grade string,
        defaulted int, spread_bp double""",
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
        props string""",
}
# These tables may have multiline CSV records, so their files are not splittable (one task each).
FREE_TEXT_TABLES = {
    "export_lines",
    "saved_responses",
    "instruments",
    "credit_reviews",
    "events",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a raw table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``path`` using the schema of the given raw table.

    The format is Parquet unless the path ends in ``.csv`` or ``.json``.
    """
    extension = path.rstrip("/").rpartition(".")[2]
    file_format = extension if extension in FORMATS else "parquet"
    options = (
        {"multiLine": str(table in FREE_TEXT_TABLES).lower()}
        if file_format == "csv"
        else {}
    )
    return read_table(spark, path, file_format, SCHEMAS[table], **options)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a raw table from ``data_dir``."""
    return read_raw(spark, table_path(data_dir, table), table)
