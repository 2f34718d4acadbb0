"""Batch inference with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.ml.models import load_model
from tickloom.sources.files import read_table, write_and_read_back


def score_table(
    spark: SparkSession, source: str, model: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Score a Parquet feature table with a saved model and write its rows with the predictions."""
    scored = load_model(spark, model).transform(read_table(spark, source))
    return write_and_read_back(scored, output, overwrite=overwrite)
