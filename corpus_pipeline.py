"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Cheap row-level filters run first to reduce the data shuffled by later stages. Near-duplicates are
removed before repeated passages; otherwise both a document and its copy would be removed. Every
stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.batches import apply_preserving_columns
from tickloom.llm.minmax_hash import SimilarityConfig
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality_rules import apply_quality_rules, fit_line_labeller
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.tables import load_training_labels, vocabulary_path
from tickloom.llm.tokenizing import with_token_ids
from tickloom.llm.toxicity import fit_toxicity_classifier
from tickloom.session import build_session, new_scratch_path
from tickloom.sources.catalog import table_path


def keep_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive or mostly boilerplate documents, including null and empty ones.

    Duplicate rows are either all kept or all dropped.
    """
    crf = fit_line_labeller(docs, load_training_labels(spark, data_dir, "quality"))
    return apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df, crf).filter("kept")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.5 or higher.

    Null and empty texts are kept. If no document is labelled toxic, all rows are kept.
    """
    classifier = fit_toxicity_classifier(
        docs, load_training_labels(spark, data_dir, "toxic")
    )
    return apply_preserving_columns(
        docs, lambda df: classifier.score(df).filter("score < 0.5")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the lowest id per near-duplicate cluster.

    Rows with a null id or no words are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove all repeated passages of 35 or more words and update ``n_chars``.

    Documents that lose all their words are dropped; null and empty texts pass through unchanged.
    """

    def remove_passages(df: DataFrame) -> DataFrame:
        return remove_repeated_passages(df).filter(
            "n_removed = 0 OR n_removed < n_words"
        )

    deduplicated = apply_preserving_columns(docs, remove_passages)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize all rows and return their pieces, packed into 2,048-token sequences.

    A null text produces only the end token.
    """
    path = vocabulary_path("word_bpe_49k.json")
    return pack_documents(
        with_token_ids(docs, path, end_id=1, by_word=True), window=2048
    )


STAGES = [
    ("quality_rules", keep_content),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and pack the documents of a data folder.

    Each stage writes Parquet to the shared scratch directory, and the next stage reads it back.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
