"""Tests for multi-probe LSH nearest-neighbour search against a brute-force reference."""

from itertools import islice

import numpy as np
import pytest

from tests.building import INF, NAN, configured, frame
from tests.comparing import assert_rows
from tests.llm.corpora import run_corpus_sql, with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.multiprobe import HashTables, perturbations
from tickloom.llm.neighbours import (
    PASS_VALUES,
    TILE_VALUES,
    SearchConfig,
    exact_neighbours,
    nearest_neighbours,
    recall,
    tune_tables,
)


def make_vectors(rows):
    return frame("vec_id long, embedding array<double>", list(rows)).coalesce(2)


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    def cosine(a, b) -> float:
        return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))

    neighbours = []
    for query in query_ids:
        ranked = sorted(
            (-cosine(vectors[query], vec), n)
            for n, vec in vectors.items()
            if n != query
        )
        neighbours += [
            (query, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def make_clustered_embeddings(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.normal(size=(n_rows // 10, 24)), 10, axis=0)
    return centres + rng.normal(0, 0.2, centres.shape)


def test_probes_each_adjacent_bucket_once_nearest_boundary_first():
    probe_sets = list(perturbations(3))
    assert len(set(probe_sets)) == len(probe_sets) == 3**3
    assert list(islice(perturbations(10), 4)) == [(), (0,), (1,), (0, 1)]


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(1)
    tables = HashTables(16, 1, 8, 1.0, 64)
    points = rng.normal(size=(4_000, 16))
    nearby = points + rng.normal(0, 0.08, points.shape)
    assert (tables.probes(points, 0)[:, 0] == tables.buckets(points, 0)).all()
    hit_rates = (tables.probes(points, 0).T == tables.buckets(nearby, 0)).mean(axis=1)
    assert (
        hit_rates[0]
        > hit_rates[4:8].mean()
        > hit_rates[8:32].mean()
        > hit_rates[32:].mean()
        > 0
    )


def test_search_scans_small_fraction_of_clustered_vectors():
    points = make_clustered_embeddings(1_000)
    tables = tune_tables(
        make_vectors(enumerate(points.tolist())), 24, 5, SearchConfig()
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    visited = [
        np.isin(tables.buckets(unit_vectors, n), tables.probes(unit_vectors[:1], n))
        for n in range(16)
    ]
    assert np.any(visited, axis=0).mean() < 0.05


def test_sample_embeddings_meet_recall_target_with_exact_scores(spark, medium_dir):
    vectors = dict(
        run_corpus_sql("SELECT vec_id, embedding FROM embeddings", medium_dir)
    )
    ranking = brute_force_neighbours(
        vectors, [n for n in vectors if n % 50 == 0], len(vectors)
    )
    ground_truth = {(query, n): (rank, score) for query, rank, n, score in ranking}
    result = sorted(queries.multiprobe_neighbours(spark, medium_dir).collect())
    assert [row[:2] for row in result] == sorted(
        row[:2] for row in ranking if row[1] <= 5
    )
    assert result == sorted(result, key=lambda row: (row.query_id, -row.score))
    ranks, scores = zip(*[ground_truth[row.query_id, row.vec_id] for row in result])
    assert [row.score for row in result] == pytest.approx(scores, abs=1e-12)
    assert np.mean(np.array(ranks) <= 5) >= 0.9


def test_tiling_skewed_segments_preserves_results(spark):
    points = make_clustered_embeddings(300)
    points[::3] = points[0]
    points[1::3] = points[1] + np.random.default_rng(2).normal(0, 0.01, (100, 24))
    vectors = dict(enumerate(points.tolist()))
    config = SearchConfig(n_tables=4, n_probes=32)
    corpus_df = make_vectors(vectors.items())
    query_df = corpus_df.filter("vec_id % 10 = 0")
    exact = exact_neighbours(query_df, corpus_df)
    untiled = nearest_neighbours(query_df, corpus_df, 5, config)
    assert_rows(exact, brute_force_neighbours(vectors, range(0, 300, 10), 5))
    assert recall(untiled, exact) >= 0.9
    with configured(spark, {TILE_VALUES.key: "400"}):
        assert_rows(
            nearest_neighbours(query_df, corpus_df, 5, config), untiled.collect()
        )


def test_results_are_independent_of_tables_per_pass(spark):
    corpus_df = make_vectors(
        enumerate(np.random.default_rng(3).normal(size=(200, 16)).tolist())
    )
    query_df = corpus_df.filter("vec_id % 5 = 0")
    config = SearchConfig(5, n_probes=8, target_recall=0.7)
    single_pass = nearest_neighbours(query_df, corpus_df, 5, config).collect()
    with configured(spark, {PASS_VALUES.key: str(2 * 200 * 16)}):
        assert_rows(nearest_neighbours(query_df, corpus_df, 5, config), single_pass)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id():
    valid = [(0, [1.0, 0.0]), (3, [4e200, 3e200]), (2, [0.0, 1e-200]), (1, [0.0, -2.0])]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [NAN, 1.0],
        [INF, 1.0],
        [None, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid, *valid, (None, [1.0, 0.0]), *enumerate(invalid, 10)]
    corpus_df = with_conflicting_columns(
        make_vectors(rows), "score", "rank", "query_id", "segment", "copy"
    )
    result = nearest_neighbours(
        corpus_df.filter("vec_id = 0 OR vec_id >= 10"), corpus_df
    )
    assert_rows(result, [(0, 1, 3, 0.8), (0, 2, 1, 0.0), (0, 3, 2, 0.0)])


def test_finds_neighbours_for_outlier_query():
    vectors = dict(enumerate((make_clustered_embeddings(200) / 20 + 1).tolist())) | {
        999: [-1.0] * 24
    }
    result = nearest_neighbours(
        make_vectors([(999, vectors[999])]), make_vectors(list(vectors.items())[:-1])
    )
    assert_rows(result, brute_force_neighbours(vectors, [999], 5))


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_returns_no_neighbours_without_other_vectors(rows):
    result = nearest_neighbours(make_vectors(rows), make_vectors(rows))
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and result.collect() == []
    )
