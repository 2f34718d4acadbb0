"""Load corpus tables from a data directory and locate tokenizer vocabulary files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.training import training_labels
from tickloom.sources.catalog import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def load_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Load one column of the labels table as ``label``, excluding held-out documents."""
    return training_labels(load(spark, data_dir, "labels"), column)


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)
