"""Near-duplicate clustering using LSH over min-max signatures, with exact verification.

No step materializes all pairs in a bucket, since a skewed bucket may hold a third of the corpus.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Documents that share a bucket are grouped by the smallest id in any of their buckets. Groups are
   split into bounded-size tiles, each of which is verified exactly and emits only a spanning
   forest. This takes linear work and finds nearly every cluster.
3. If a bucket still spans multiple clusters, the documents outside its largest cluster are compared
   with all the others, tile by tile, so that no edge is missed.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import Columns, add_columns, map_groups, sanitized_text
from tickloom.llm.matching import filter_by_ids
from tickloom.llm.minmax_hash import (
    SimilarityConfig,
    compute_band_keys,
    compute_exact_adjacency,
    hash_shingles,
)
from tickloom.operators.components import connected_components
from tickloom.operators.lookup import LookupTable
from tickloom.session import IntSetting, materialize

# Approximate per-block limits on text size and document count. A tile holds one or two blocks.
BLOCK_BYTES = IntSetting("spark.tickloom.duplicateBlockBytes", 1024 * 1024)
BLOCK_DOCUMENTS = 256


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A
    text shorter than the shingle width counts as one shingle; a text that is null or has no words
    has no shingles and matches nothing. Rows with the same id are treated as one document. Rows
    with a null id are kept and have a null component.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    sketches = materialize(_compute_sketches(texts, config))
    clustered = _with_initial_component(sketches)
    representatives = clustered.filter(
        F.col("digest").isNotNull() & (F.col("doc_id") == F.col("component"))
    )
    members = _get_bucket_members(representatives)
    candidate_ids = members.select("doc_id").distinct()
    candidates = materialize(filter_by_ids(texts, candidate_ids, "semi").distinct())

    initial_merges = _resolve_component_merges(
        _find_edges(_assign_leader_tiles(members), candidates, config).union(
            _find_same_id_edges(clustered)
        )
    )
    cross_cluster_tiles = _assign_cross_cluster_tiles(
        _relabel_components(members, initial_merges)
    )
    clustered = _relabel_components(
        _relabel_components(clustered, initial_merges),
        _resolve_component_merges(_find_edges(cross_cluster_tiles, candidates, config)),
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component")).alias("kept")
    return clustered.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by :func:`cluster_near_duplicates`, deduplicated by id."""
    clusters = cluster_near_duplicates(docs, config).dropna(subset="doc_id")
    id_counts = clusters.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_docs = filter_by_ids(docs, duplicate_ids, "anti")
    kept_duplicate_ids = duplicate_ids.filter("kept")
    if kept_duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, kept_duplicate_ids, "semi").dropDuplicates(["doc_id"])
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's block weight and the size, digest and LSH buckets of its shingle set."""

    def sketch_batch(batch: pa.Array) -> Columns:
        hashes, offsets = hash_shingles(batch, config.shingle_words)
        band_keys = compute_band_keys(hashes, offsets, config.n_bands)
        offset_list = offsets.tolist()
        return [
            np.diff(offsets),
            pa.array(
                [
                    xxhash.xxh3_128_digest(hashes[start:stop])
                    for start, stop in zip(offset_list, offset_list[1:])
                ]
            ),
            pa.FixedSizeListArray.from_arrays(band_keys.ravel(), config.n_bands),
        ]

    block_fraction = F.octet_length("text") / BLOCK_BYTES.get(texts.sparkSession)
    weighted_texts = texts.withColumn(
        "weight", F.greatest(block_fraction, F.lit(1 / BLOCK_DOCUMENTS))
    )
    schema = "n_shingles long, digest binary, buckets array<long>"
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sketches = add_columns(weighted_texts, sketch_batch, ["text"], schema).drop("text")
    return sketches.withColumn("digest", F.when(is_matchable, F.col("digest")))


def _with_initial_component(sketches: DataFrame) -> DataFrame:
    """Initialize each row's ``component`` to the smallest id with the same shingle set."""
    by_digest = sketches.dropna(subset="digest").groupBy("digest")
    duplicate_digests = by_digest.agg(
        F.min("doc_id").alias("merged"), F.count("*").alias("n")
    ).filter("n > 1")
    df = sketches.withColumn("component", F.col("doc_id"))
    return _relabel_components(df, LookupTable(duplicate_digests.drop("n"), ["digest"]))


def _relabel_components(df: DataFrame, merges: LookupTable) -> DataFrame:
    joined_df = merges.attach(df)
    return joined_df.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of each multi-document bucket, with its smallest id as ``leader``."""
    bucket = F.explode("buckets").alias("bucket")
    members = representatives.select("doc_id", "component", "weight", bucket)
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    leaders = LookupTable(bucket_stats.filter("n > 1").drop("n"), ["bucket"])
    return materialize(leaders.attach(members).dropna(subset="leader"))


def _block_id(n_blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_blocks)


def _assign_leader_tiles(members: DataFrame) -> DataFrame:
    """Assign documents to tiles, grouped by smallest leader. Leaders also join their own group."""
    own_group = F.when(F.bool_or(F.col("doc_id") == F.col("leader")), F.col("doc_id"))
    groups = F.array_distinct(F.array_compact(F.array(F.min("leader"), own_group)))
    assignments = members.groupBy("doc_id", "component", "weight").agg(
        groups.alias("groups")
    )
    assignments = materialize(
        assignments.withColumn("group", F.explode("groups")).drop("groups")
    )
    block_counts = assignments.groupBy("group").agg(
        F.ceil(F.sum("weight")).alias("n_blocks")
    )
    large_groups = LookupTable(block_counts.filter("n_blocks > 1"), ["group"])
    # Hash-partition large groups with two seeds so tiles overlap and their spanning forests connect.
    n_blocks = F.col("n_blocks")
    overlapping_tiles = F.array(
        _block_id(n_blocks), n_blocks + _block_id(n_blocks, seed=1)
    )
    tiles = F.when(n_blocks.isNull(), F.array(F.lit(0))).otherwise(overlapping_tiles)
    return large_groups.attach(assignments).withColumn("tile", F.explode(tiles))


def _assign_cross_cluster_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that any two members of a bucket from different clusters share a tile.

    Buckets are grouped by their largest cluster. Each block from the other clusters (``guests``)
    is paired with every other block. Blocks from the largest cluster (``hosts``) need not be
    paired with each other.
    """
    cluster_sizes = members.groupBy("bucket", "component").count()
    largest_cluster = F.max_by(
        "component", F.struct("count", -F.col("component"))
    ).alias("group")
    mixed_buckets = (
        cluster_sizes.groupBy("bucket")
        .agg(largest_cluster, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    mixed_members = (
        LookupTable(mixed_buckets, ["bucket"]).attach(members).dropna(subset="group")
    )
    is_minority = F.col("component") != F.col("group")
    assignments = materialize(
        mixed_members.select("doc_id", "weight", "group", "component").distinct()
    )
    block_counts = assignments.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_minority, F.col("weight")))).alias("guests"),
        F.ceil(F.sum(F.when(~is_minority, F.col("weight")))).alias("hosts"),
    )
    n_minority_blocks = F.col("guests")
    n_dominant_blocks = F.col("hosts")
    block_id = F.when(is_minority, _block_id(n_minority_blocks)).otherwise(
        n_minority_blocks + _block_id(n_dominant_blocks)
    )
    other_block_ids = F.sequence(
        F.lit(0),
        F.when(is_minority, n_minority_blocks + n_dominant_blocks).otherwise(
            n_minority_blocks
        )
        - 1,
    )
    block_pairs = (
        LookupTable(block_counts, ["group"])
        .attach(assignments)
        .withColumn("other", F.explode(other_block_ids))
    )
    tile_id = F.least(block_id, "other") * (
        n_minority_blocks + n_dominant_blocks
    ) + F.greatest(block_id, "other")
    return block_pairs.filter(block_id != F.col("other")).withColumn("tile", tile_id)


def _find_edges(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify each tile and emit an edge from each component to the smallest one it can reach."""

    def build_spanning_forest(components: pa.Array, batch: pa.Array) -> Columns:
        labels = components.to_numpy()
        adjacency = compute_exact_adjacency(batch, config) | (labels[:, None] == labels)
        min_labels = _min_reachable_labels(adjacency, labels)
        return np.unique(
            np.stack([labels, min_labels])[:, labels != min_labels], axis=1
        )

    tiles = assignments.join(texts, "doc_id").select(
        "group", "tile", "component", "text"
    )
    return map_groups(
        tiles, ["group", "tile"], build_spanning_forest, "component long, merged long"
    )


def _find_same_id_edges(df: DataFrame) -> DataFrame:
    """Return edges between the initial components of different texts that share a ``doc_id``."""
    components_by_id = df.groupBy("doc_id").agg(
        F.collect_set("component").alias("classes")
    )
    return components_by_id.filter(F.size("classes") > 1).select(
        F.explode("classes"), F.array_min("classes")
    )


def _resolve_component_merges(edges: DataFrame) -> LookupTable:
    """Build a lookup from each ``component`` in ``edges`` to its ``merged`` component."""
    merges = connected_components(edges, "component", "merged")
    return LookupTable(merges.toDF("component", "merged"), ["component"])


def _min_reachable_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the smallest label reachable from each node of a symmetric adjacency matrix."""
    min_labels = labels.copy()
    unvisited = np.ones(len(labels), bool)
    for root in np.argsort(labels):
        frontier = adjacency[root] & unvisited
        while frontier.any():
            min_labels[frontier], unvisited[frontier] = labels[root], False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return min_labels
