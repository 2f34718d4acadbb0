"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.byte_bpe import ByteBpe
from tickloom.llm.compression_classifier import fit_compression_classifier
from tickloom.llm.minmax_hash import SimilarityConfig
from tickloom.llm.near_duplicates import cluster_near_duplicates
from tickloom.llm.neighbours import nearest_neighbours
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality_rules import apply_quality_rules, fit_line_labeller
from tickloom.llm.sharding import SlotMap, assign_shards, plan_shards, with_positions
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.tables import load, load_training_labels, vocabulary_path
from tickloom.llm.tokenizing import with_token_ids
from tickloom.llm.toxicity import fit_toxicity_classifier
from tickloom.llm.training import is_holdout
from tickloom.session import materialize, new_scratch_path


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted, *extra_columns
    )


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality with a compression classifier."""
    docs = load(spark, data_dir, "documents")
    classifier = fit_compression_classifier(
        docs, load_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(classifier.score(docs), 0.3, "size_difference")


def virtual_slot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 byte-balanced shards using a saved slot map."""
    docs = load(spark, data_dir, "documents")
    slot_map_path = new_scratch_path(spark, "slot-map")
    plan_shards(docs, n_shards=24).save(spark, slot_map_path)
    slot_map = SlotMap.load(spark, slot_map_path)
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    records = assign_shards(docs, slot_map).select(
        "doc_id", "size", checksum, "shard", "virtual_slot"
    )
    return with_positions(materialize(records), slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    bpe = ByteBpe(spark, vocabulary_path("byte_bpe_50k.tiktoken"))
    return bpe.round_trip(load(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and content metrics, and whether it passes."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    crf = fit_line_labeller(docs, load_training_labels(spark, data_dir, "quality"))
    return apply_quality_rules(docs, crf).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
    )


def nnls_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with token id checksums."""
    docs = load(spark, data_dir, "documents")
    vocab_path = vocabulary_path("word_bpe_49k.json")
    pieces = pack_documents(with_token_ids(docs, vocab_path, end_id=1, by_word=True))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def minmax_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    return cluster_near_duplicates(
        load(spark, data_dir, "documents"), SimilarityConfig(3, 85)
    )


def kneser_ney_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using toxic and non-toxic language models."""
    docs = load(spark, data_dir, "documents")
    classifier = fit_toxicity_classifier(
        docs, load_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(
        classifier.score(docs), 0.5, "ordinary_log_likelihood", "toxic_log_likelihood"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def multiprobe_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by cosine similarity for embeddings with ids divisible by 50."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
