"""Approximate nearest neighbours by cosine similarity, using multiprobe LSH and exact reranking.

On unit vectors, maximizing cosine similarity minimizes Euclidean distance, so p-stable LSH applies.
The buckets of each hash table are partitioned into *segments*. A vector is shuffled to the segment
of its bucket and a query to the segments of its probes. Candidates in the probed buckets are scored
exactly, and only each query's top k are emitted. Skewed segments are split into tiles to bound task
size. Large inputs are searched in passes of as few as one hash table, so shuffle files for all
tables are never on disk at once and losing an executor only affects the current pass.

Vectors are rows of ``vec_id`` and ``embedding``. A vector is dropped if it is null or zero, has a
null or non-finite component, has no id, or differs from the most common dimension. Rows are
deduplicated, other columns are ignored, and empty inputs produce an empty result.
"""

import logging
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import is_finite
from tickloom.llm.batches import (
    Columns,
    add_columns,
    map_groups,
    materialize_and_free_shuffles,
)
from tickloom.llm.multiprobe import HashTables
from tickloom.llm.words import counts_to_offsets, concat_ranges
from tickloom.operators.ranking import top_k
from tickloom.operators.tiling import with_tiles
from tickloom.session import IntSetting, materialize, create_small_df

logger = logging.getLogger(__name__)

# Approximate number of vector components and probe keys per tile, for each side of the search.
TILE_VALUES = IntSetting("spark.tickloom.neighbourTileValues", 2_000_000)
# Maximum vector components per pass across its hash tables. A pass covers at least one table.
PASS_VALUES = IntSetting("spark.tickloom.neighbourPassValues", 500_000_000)
ROWS_PER_STEP = 256
# Well above the floating-point error of a cosine similarity.
ROUNDING_MARGIN = 1e-9
MAX_PROJECTIONS = 32
CELL_PER_DISTANCE = 2.0
MIN_DISTANCE = 0.05
PAIR_SCHEMA = "query_id long, vec_id long, score double"
NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """LSH settings: number of hash tables, probes per table and hash length tuning.

    Tuning finds the exact neighbours of ``tuning_rows`` sampled vectors by brute force, derives the
    bucket width from their distances, and picks the longest hash that reaches ``target_recall``.
    """

    n_tables: int = 16
    n_probes: int = 256
    target_recall: float = 0.97
    tuning_rows: int = 256


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The columns are ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity
    in double precision. Ties are broken by lowest id, and vectors with the query's own id are
    excluded. Queries with fewer than ``k`` candidates fall back to a brute-force search.
    """
    dimension, n_rows = _most_common_dimension(vectors)
    if not n_rows:
        return create_small_df(vectors.sparkSession, [], NEIGHBOUR_SCHEMA)
    valid_queries = materialize_and_free_shuffles(
        _filter_valid_vectors(queries, dimension)
    )
    indexed = materialize_and_free_shuffles(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors, dimension), k + 1)
    )
    tables = tune_tables(indexed, dimension, k, config)
    neighbours = _search_in_passes(
        valid_queries, indexed, tables, k, n_rows * dimension
    )
    complete_query_ids = neighbours.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id")
    )
    fallback_queries = materialize(
        valid_queries.join(complete_query_ids, "vec_id", "anti")
    )
    if fallback_queries.isEmpty():
        return neighbours
    return _rank_top_k(
        neighbours.union(
            _search_tables(
                fallback_queries, indexed, _single_bucket_tables(dimension), k
            )
        ),
        k,
    )


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Return the exact ``k`` nearest neighbours by blockwise brute force, for measuring recall."""
    dimension, _ = _most_common_dimension(vectors)
    valid_queries = _filter_valid_vectors(queries, dimension)
    valid_vectors = _filter_valid_vectors(vectors, dimension)
    return _search_tables(
        valid_queries, valid_vectors, _single_bucket_tables(dimension), k
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``, or 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
    ).first()[0]


def tune_tables(
    vectors: DataFrame, dimension: int, k: int, config: SearchConfig
) -> HashTables:
    """Tune hash tables on valid vectors of one dimension, as described in :class:`SearchConfig`."""
    sample = materialize(
        vectors.orderBy(F.xxhash64("vec_id")).limit(config.tuning_rows)
    )
    ground_truth = _search_tables(sample, vectors, _single_bucket_tables(dimension), k)
    truth_with_queries = materialize(
        ground_truth.join(F.broadcast(sample.toDF("query_id", "query")), "query_id")
    )
    pairs = (
        vectors.join(F.broadcast(truth_with_queries), "vec_id")
        .limit(k * config.tuning_rows)
        .toArrow()
    )
    if not len(pairs):
        return _single_bucket_tables(dimension)
    queries, neighbours = (
        _normalize_rows(_to_scaled_matrix(pairs[side]))
        for side in ("query", "embedding")
    )
    distance = np.quantile(np.linalg.norm(queries - neighbours, axis=1), 0.9)
    width = CELL_PER_DISTANCE * max(distance, MIN_DISTANCE)

    def build_tables(n_projections: int) -> HashTables:
        return HashTables(
            dimension, config.n_tables, n_projections, width, config.n_probes
        )

    def is_below_target_recall(n_projections: int) -> bool:
        tables = build_tables(n_projections)
        is_found = np.zeros(len(pairs), bool)
        for table_id in range(config.n_tables):
            is_found |= (
                tables.probes(queries, table_id).T
                == tables.buckets(neighbours, table_id)
            ).any(axis=0)
        return is_found.mean() < config.target_recall

    n_projections = 1 + bisect_left(
        range(2, MAX_PROJECTIONS + 1), True, key=is_below_target_recall
    )
    logger.info("hashing with %d projections and cells of %.3f", n_projections, width)
    return build_tables(n_projections)


def _single_bucket_tables(dimension: int) -> HashTables:
    return HashTables(dimension, n_tables=1, n_projections=1, width=np.inf, n_probes=1)


def _search_in_passes(
    queries: DataFrame, vectors: DataFrame, tables: HashTables, k: int, n_values: int
) -> DataFrame:
    """Search all tables. Each pass materializes the running top k and frees its shuffle files."""
    spark = vectors.sparkSession
    table_ids = range(tables.n_tables)
    # Segments average half a tile, so only skewed segments are split.
    n_segments = -(-2 * n_values // TILE_VALUES.get(spark))
    pass_size = max(1, PASS_VALUES.get(spark) // n_values)
    neighbours = materialize_and_free_shuffles(
        _search_tables(queries, vectors, tables, k, n_segments, table_ids[:pass_size])
    )
    for start in table_ids[pass_size::pass_size]:
        pass_neighbours = _search_tables(
            queries,
            vectors,
            tables,
            k,
            n_segments,
            table_ids[start : start + pass_size],
        )
        neighbours = materialize_and_free_shuffles(
            _rank_top_k(neighbours.union(pass_neighbours), k)
        )
    return neighbours


def _search_tables(
    queries: DataFrame,
    vectors: DataFrame,
    tables: HashTables,
    k: int,
    n_segments: int = 1,
    table_ids: Sequence[int] = (0,),
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours in the hash tables given by ``table_ids``."""
    indexed = _assign_segments(vectors, tables, table_ids, n_segments, is_query=False)
    entries = indexed.union(
        _assign_segments(queries, tables, table_ids, n_segments, is_query=True)
    )
    tile_fraction = (F.size("embedding") + F.size("keys")) / TILE_VALUES.get(
        vectors.sparkSession
    )
    tiles = with_tiles(entries, "segment", F.col("is_query"), "vec_id", tile_fraction)
    scored_pairs = map_groups(
        tiles, ["segment", "tile"], lambda *tile: _search_tile(*tile, k), PAIR_SCHEMA
    )
    return _rank_top_k(scored_pairs, k)


def _is_valid_vector() -> Column:
    is_finite_nonzero = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    return F.col("vec_id").isNotNull() & is_finite_nonzero


def _most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common dimension among valid vectors and its row count."""
    dimension_counts = (
        vectors.filter(_is_valid_vector())
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    return dimension_counts.orderBy(F.desc("count"), "length").first() or (0, 0)


def _filter_valid_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid = vectors.filter(_is_valid_vector() & (F.size("embedding") == dimension))
    typed = valid.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    return typed.distinct()


def _limit_duplicate_vectors(vectors: DataFrame, n: int) -> DataFrame:
    """Keep the ``n`` lowest ids per embedding. Duplicates always tie, so the rest never rank."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("copy", row_number).filter(F.col("copy") <= n).drop("copy")
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_k(deduplicated, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _assign_segments(
    vectors: DataFrame,
    tables: HashTables,
    table_ids: Sequence[int],
    n_segments: int,
    is_query: bool,
) -> DataFrame:
    """Explode each vector into one row per segment containing its bucket or, for queries, a probe."""
    compute_keys = tables.probes if is_query else tables.buckets

    def group_keys_by_segment(unit_vectors: np.ndarray) -> pa.Array:
        keys = np.column_stack(
            [compute_keys(unit_vectors, table_id) for table_id in table_ids]
        )
        key_table_ids = np.repeat(table_ids, keys.shape[1] // len(table_ids))
        segments = keys % n_segments + n_segments * key_table_ids
        keys = np.take_along_axis(
            keys, np.argsort(segments, kind="stable"), axis=1
        ).ravel()
        segments.sort()
        is_first = np.diff(segments, prepend=-1) > 0
        key_lists = pa.ListArray.from_arrays(
            np.append(np.flatnonzero(is_first), len(keys)), keys
        )
        pairs = pa.StructArray.from_arrays(
            [segments[is_first], key_lists], ["segment", "keys"]
        )
        return pa.ListArray.from_arrays(counts_to_offsets(is_first.sum(axis=1)), pairs)

    def assign_batch(embeddings: pa.Array) -> Columns:
        chunks = np.array_split(
            _normalize_rows(_to_scaled_matrix(embeddings)),
            -(-len(embeddings) // ROWS_PER_STEP),
        )
        return [pa.concat_arrays(map(group_keys_by_segment, chunks))]

    schema = "visits array<struct<segment: long, keys: array<long>>>"
    return add_columns(vectors, assign_batch, ["embedding"], schema).select(
        F.lit(is_query).alias("is_query"), "vec_id", "embedding", F.inline("visits")
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, scaled by powers of two so squares don't overflow or underflow."""
    rows = pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / _norms(rows)[:, None]


class _CandidateIndex:
    """In-memory vector index for exact reranking of candidates."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self._ids = ids
        self._rows = rows
        self._norms = _norms(rows)

    def nearest(
        self, query_id: int, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> Columns:
        """Return the top ``k`` of the ``candidates`` (row indices) as ``PAIR_SCHEMA`` columns."""
        candidates = candidates[self._ids[candidates] != query_id]
        norm_products = self._norms[candidates] * _norms(query[None])
        use_full_scan = 4 * len(candidates) > len(self._rows)
        approx_scores = (
            (self._rows @ query)[candidates]
            if use_full_scan
            else self._rows[candidates] @ query
        ) / norm_products
        rescore_mask = (
            approx_scores
            >= np.sort(approx_scores)[-k:].min(initial=np.inf) - ROUNDING_MARGIN
        )
        # Matmul rounding depends on row position. Rescore per row so identical vectors tie exactly.
        scores = (self._rows[candidates[rescore_mask]] * query).sum(
            axis=1
        ) / norm_products[rescore_mask]
        ids = self._ids[candidates[rescore_mask]]
        top_indices = np.lexsort((ids, -scores))[:k]
        return [
            np.full(len(top_indices), query_id),
            ids[top_indices],
            scores[top_indices],
        ]


def _search_tile(
    is_query: pa.Array, ids: pa.Array, embeddings: pa.Array, keys: pa.Array, k: int
) -> Columns:
    ids, rows, query_mask = (
        ids.to_numpy(),
        _to_scaled_matrix(embeddings),
        is_query.to_numpy(zero_copy_only=False),
    )
    buckets = keys.filter(~query_mask).flatten().to_numpy()
    vector_indices = np.flatnonzero(~query_mask)[np.argsort(buckets)]
    buckets, index = np.sort(buckets), _CandidateIndex(
        ids[vector_indices], rows[vector_indices]
    )

    def search_query(query_row: int) -> Columns:
        probes = keys[query_row].values.to_numpy()
        starts, stops = (
            np.searchsorted(buckets, probes, side) for side in ("left", "right")
        )
        return index.nearest(
            ids[query_row], rows[query_row], concat_ranges(starts, stops - starts), k
        )

    empty_result = [ids[:0], ids[:0], np.zeros(0)]
    return [
        np.concatenate(column)
        for column in zip(empty_result, *map(search_query, np.flatnonzero(query_mask)))
    ]
