"""Jobs that ingest raw downloads into typed tables and convert tables between file formats."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numeric import sum_or_zero
from tickloom.market.prices import DAILY_KEYS
from tickloom.operators.cleaning import keep_latest
from tickloom.operators.lookup import LookupTable
from tickloom.session import map_concurrently, materialize
from tickloom.sources.catalog import read_raw
from tickloom.sources.exports import (
    RECORD_SCHEMA,
    VALID,
    is_invalid,
    is_valid,
    parse_export_lines,
)
from tickloom.sources.files import (
    FORMATS,
    append_new_rows,
    read_table,
    write_and_read_back,
    write_table,
)
from tickloom.sources.responses import flatten_items, parse_responses

REJECT_COLUMNS = ("line_id", "file_name", "line_no", "raw_text", "verdict")


def checked_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse, validate and materialise export lines, keeping ``raw_text`` only for invalid ones."""
    lines = parse_export_lines(read_raw(spark, path, "export_lines"))
    text_if_invalid = F.when(is_invalid(), F.col("raw_text"))
    return materialize(lines.withColumn("raw_text", text_if_invalid))


def load_exports_strict(
    spark: SparkSession, exports: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Load the CSV price exports that have no invalid lines and return a per-file report.

    Records are written to ``output/records``, partitioned by date. A file with any invalid line is
    rejected entirely; ``output/refusals`` lists the file, the line and the failed validation rule.
    """
    lines = checked_export_lines(spark, exports)
    rejects = lines.filter(is_invalid()).select(*REJECT_COLUMNS)
    rejected_files = rejects.select(
        "file_name", F.lit(True).alias("refused")
    ).distinct()
    records = LookupTable(rejected_files, ["file_name"]).attach(
        lines.filter(is_valid())
    )
    write_table(
        records.filter(F.isnull("refused")).select("line_id", *RECORD_SCHEMA),
        f"{output}/records",
        partition_by=["trade_date"],
        overwrite=overwrite,
    )
    write_table(rejects, f"{output}/refusals", overwrite=overwrite)

    is_loaded = F.count_if(is_invalid()) == 0
    return lines.groupBy("file_name").agg(
        F.count_if(is_valid() | is_invalid()).alias("n_records"),
        F.count_if(is_invalid()).alias("n_bad"),
        F.min(F.when(is_invalid(), F.col("line_no"))).alias("first_bad_line"),
        is_loaded.alias("loaded"),
        F.when(is_loaded, sum_or_zero("volume")).alias("loaded_volume"),
    )


def load_exports_with_quarantine(
    spark: SparkSession, exports: str, output: str
) -> DataFrame:
    """Load valid CSV price export lines and return the validation result for every stored line.

    Valid lines are appended to ``output/records``, partitioned by date, and invalid lines to
    ``output/quarantine``. Existing lines are skipped, so the job can be rerun as exports arrive.
    """
    lines = checked_export_lines(spark, exports)
    records = lines.filter(is_valid()).select("line_id", *RECORD_SCHEMA)
    rejects = lines.filter(is_invalid()).select(*REJECT_COLUMNS)
    append_new_rows(records, f"{output}/records", "line_id", partition_by="trade_date")
    append_new_rows(rejects, f"{output}/quarantine", "line_id")

    loaded = read_table(spark, f"{output}/records", schema=records.schema)
    quarantined = read_table(spark, f"{output}/quarantine", schema=rejects.schema)
    return loaded.select(
        "line_id", F.lit(VALID).alias("verdict"), *RECORD_SCHEMA
    ).unionByName(quarantined.select("line_id", "verdict"), allowMissingColumns=True)


def load_responses(
    spark: SparkSession, responses: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Flatten saved JSON responses into daily closes, keeping the latest fetch per symbol and date.

    Closes are written to ``output/closes``, and responses that yield none to ``output/unusable``.
    """
    parsed = materialize(parse_responses(read_raw(spark, responses, "saved_responses")))
    unusable = parsed.filter(F.isnotnull("problem")).select(
        "response_id", "fetched_at", "problem"
    )
    write_table(unusable, f"{output}/unusable", overwrite=overwrite)
    latest = keep_latest(
        flatten_items(parsed), DAILY_KEYS, ["fetched_at", "response_id", "position"]
    )
    return write_and_read_back(
        latest.drop("fetched_at", "position"), f"{output}/closes", overwrite=overwrite
    )


def convert_formats(
    spark: SparkSession,
    source: str,
    output: str,
    partition_by: Sequence[str] = (),
    formats: Sequence[str] = FORMATS,
    overwrite: bool = False,
) -> DataFrame:
    """Copy a Parquet table to ``output/<format>`` in each format, and return the rows read back.

    Partition directory names cannot distinguish empty strings from nulls, so a ``<name>_is_empty``
    flag column is written for each partition column that contains empty strings.
    """
    table = read_table(spark, source)
    empty_flags, restored_columns = {}, {}
    for name in partition_by:
        is_empty = F.col(name).cast("string") == ""
        if not table.filter(is_empty).isEmpty():
            empty_flags[f"{name}_is_empty"] = is_empty
            restored_columns[name] = F.when(F.col(f"{name}_is_empty"), "").otherwise(
                F.col(name)
            )
    flagged = table.withColumns(empty_flags)

    def convert_to_format(file_format: str) -> DataFrame:
        stored = write_and_read_back(
            flagged, f"{output}/{file_format}", file_format, partition_by, overwrite
        )
        format_column = F.lit(file_format).alias("file_format")
        return stored.withColumns(restored_columns).select(
            format_column, *table.columns
        )

    return reduce(DataFrame.union, map_concurrently(spark, convert_to_format, formats))
