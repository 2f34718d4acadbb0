"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.building import configured
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    prose,
    run_corpus_sql,
    documents_from_rows,
    with_conflicting_columns,
    split_words,
)
from tickloom.llm import queries
from tickloom.llm.minmax_hash import (
    SimilarityConfig,
    compute_exact_adjacency,
    compute_signatures,
)
from tickloom.llm.near_duplicates import (
    BLOCK_BYTES,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tickloom.llm.queries_sql import NEAR_DUPLICATE_CLUSTERS


def shingles(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, similarity: SimilarityConfig) -> list[tuple]:
    shingled = [(n, shingles(text, similarity.shingle_words)) for n, text in rows]
    cluster_ids = {n: n for n, _ in rows}
    for (m, a), (n, b) in combinations(
        [row for row in shingled if row[0] is not None and row[1]], 2
    ):
        if 100 * len(a & b) >= similarity.min_percent * len(a | b):
            low, high = sorted([cluster_ids[m], cluster_ids[n]])
            cluster_ids = {
                key: low if value == high else value
                for key, value in cluster_ids.items()
            }
    return [
        (n, len(shingle_set), cluster_ids[n], cluster_ids[n] == n)
        for n, shingle_set in shingled
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    values = np.random.default_rng(0).integers(2**64, size=(4_000, 8), dtype=np.uint64)
    offsets = np.arange(0, 6 * 4_001, 6)
    a, b = (
        compute_signatures(subset.ravel(), offsets, 8)
        for subset in (values[:, :6], values[:, 2:])
    )
    assert (a == b).mean(axis=(0, 1)) == pytest.approx([0.5, 0.5], abs=0.01)
    assert (a == b).mean(axis=(1, 2)).var() < 0.5 * 0.5 / 16


def test_similarity_threshold_is_inclusive():
    words = [f"w{n}" for n in range(22)]
    texts = pa.array([" ".join(words[:length]) for length in (22, 19, 18)])
    assert compute_exact_adjacency(texts, SimilarityConfig(3, 85))[0].tolist() == [
        True,
        True,
        False,
    ]


def test_edge_case_rows_match_brute_force(as_if_huge):
    rows = [
        *make_edge_case_rows(),
        (20, "ONE"),
        (21, "two words"),
        (22, "É"),
        (23, "é"),
        (24, "again " * 9),
    ]
    rows += [
        (25, prose(9001, 29_000)),
        (26, "a b c d e"),
        (26, "one"),
        (27, "a b c d e"),
    ]
    docs = with_conflicting_columns(
        documents_from_rows(rows), "component", "kept", "digest", "weight", "bucket"
    )
    assert_rows(
        cluster_near_duplicates(docs), brute_force_clusters(rows, SimilarityConfig())
    )


def test_tiling_large_buckets_preserves_matches_near_threshold(spark):
    rng = random.Random(0)
    base = prose(1, 80)
    chain = [prose(2, 80)]
    for _ in range(15):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = (
        [base] * 40
        + [apply_random_edits(base, rng.randint(1, 4), rng) for _ in range(90)]
        + chain
    )
    rng.shuffle(texts)
    with configured(spark, {BLOCK_BYTES.key: "6000"}):
        clusters = cluster_near_duplicates(
            make_documents(texts), SimilarityConfig(3, 85)
        )
        assert_rows(
            clusters,
            brute_force_clusters(list(enumerate(texts)), SimilarityConfig(3, 85)),
        )


def test_keeps_one_row_per_cluster_and_preserves_columns():
    text, other = prose(1, 200), prose(2, 50)
    rows = [
        (5, text),
        (3, text + " more"),
        (7, other),
        (7, other),
        (None, other),
        (8, ""),
        (9, ""),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents_from_rows(rows), "kept")
    )
    assert_rows(
        deduplicated, [(*row, "theirs", "theirs") for row in (rows[1], *rows[3:])]
    )


def test_empty_input_yields_no_clusters():
    assert cluster_near_duplicates(make_documents([])).collect() == []


def test_sample_documents_match_reference_sql(spark, medium_dir):
    expected = run_corpus_sql(NEAR_DUPLICATE_CLUSTERS, medium_dir)
    assert not all(kept for *_, kept in expected)
    assert_rows(queries.minmax_near_duplicates(spark, medium_dir), expected)
