"""Test that recompression-based deduplication exactly matches brute-force n-gram counting."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tickloom.llm.queries_sql import REPEATED_PASSAGES
from tickloom.llm.recompression import select_anchors
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.words import Words, mix64

sequence_strategy = st.lists(st.integers(0, 3), max_size=60) | st.lists(
    st.integers(0, 999), max_size=90
)


def assert_matches_reference(rows, window: int, docs=None) -> None:
    tokenized = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(w[n : n + window]) for n in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    expected = Counter()
    for (doc_id, text), words, ngrams in zip(rows, tokenized, doc_ngrams):
        removed = {
            n + k
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        remaining_words = tuple(
            word for n, word in enumerate(words) if n not in removed
        )
        expected[
            doc_id,
            text is None,
            remaining_words,
            len(words),
            len(removed),
            frozenset(removed),
        ] += 1
    actual = Counter()
    for row in remove_repeated_passages(
        docs or documents_from_rows(rows), window
    ).collect():
        removed = frozenset(n for span in row.removed for n in range(*span))
        remaining_words = tuple(split_words(row.text))
        actual[
            row.doc_id,
            row.text is None,
            remaining_words,
            row.n_words,
            row.n_removed,
            removed,
        ] += 1
    assert actual == expected


@settings(deadline=None, max_examples=300)
@given(
    sequence_strategy,
    st.lists(sequence_strategy, min_size=4, max_size=4),
    st.sampled_from([1, 2, 7, 20, 35]),
)
def test_identical_windows_select_same_anchor_in_any_context(passage, contexts, window):
    def get_anchor_keys(prefix, suffix):
        anchors, keys = select_anchors(
            mix64(np.array(prefix + passage + suffix, np.uint64)), window
        )
        passage_anchors = anchors[len(prefix) :][: max(len(passage) - window + 1, 0)]
        return (
            keys[passage_anchors].tolist(),
            np.flatnonzero(np.diff(passage_anchors)).tolist(),
        )

    assert (
        get_anchor_keys(*contexts[:2])
        == get_anchor_keys(*contexts[2:])
        == get_anchor_keys([], [])
    )


def test_anchors_are_sparse_and_have_distinct_keys():
    anchors, keys = select_anchors(Words.of(pa.array([prose(0, 50_000)])).hashes(), 35)
    unique_anchors = np.unique(anchors[:-35])
    assert len(unique_anchors) < 50_000 / 12 and len(set(keys[unique_anchors])) == len(
        unique_anchors
    )


def test_removes_repeats_of_at_least_35_words_and_preserves_whitespace():
    long, short = (" ".join(prose(seed, n).split()) for seed, n in [(1, 35), (2, 34)])
    texts = [
        f" a\n\n{long} b\tc ",
        long.replace(" ", "\n") + " d",
        f"e {short}",
        f"{short}  f",
    ]
    deduplicated = remove_repeated_passages(make_documents(texts)).select(
        "doc_id", "text", "removed"
    )
    expected = [(0, " a\n\nb\tc ", [(1, 36)]), (1, "d", [(0, 35)])]
    assert_rows(deduplicated, [*expected, (2, texts[2], []), (3, texts[3], [])])


@pytest.mark.parametrize(("alphabet", "window"), [("ab", 14), ("abcdefghij", 35)])
def test_runs_periodic_text_and_shared_passages_match_reference(
    as_if_huge, alphabet, window
):
    rng = random.Random(0)
    shared_passages = [
        rng.choices(alphabet, k=rng.randint(window - 5, 80)) for _ in range(15)
    ]

    def make_segment() -> list[str]:
        periodic = rng.choices(alphabet, k=rng.randint(1, 3)) * rng.randint(
            1, window + 2
        )
        noise = rng.choices(alphabet, k=rng.randint(0, 40))
        return rng.choice(
            [rng.choice(shared_passages)[rng.randint(0, 9) :], periodic, noise, noise]
        )

    texts = [
        " ".join(word for _ in range(n % 6) for word in make_segment())
        for n in range(120)
    ]
    assert_matches_reference(list(enumerate(texts + [texts[5]] * 60)), window)


def test_edge_case_rows_match_reference():
    rows = [*make_edge_case_rows(), (3, prose(9001, 500) + " " + prose(5, 50))]
    docs = with_conflicting_columns(
        documents_from_rows(rows), "id", "unique", "others", "n_words", "result", "span"
    )
    assert_matches_reference(rows, 35, docs)


def test_empty_input_returns_no_rows():
    assert remove_repeated_passages(make_documents([])).collect() == []


def test_sample_documents_match_reference_sql(spark, small_dir):
    expected = run_corpus_sql(REPEATED_PASSAGES, small_dir)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_rows(queries.repeated_passages(spark, small_dir), expected)
