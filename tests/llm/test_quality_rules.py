"""Test base metrics against a reference implementation and the CRF against brute-force enumeration."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents,
    make_labels,
    make_edge_case_rows,
    prose,
    run_corpus_sql,
    documents_from_rows,
    with_conflicting_columns,
    split_words,
)
from tickloom.llm import queries
from tickloom.llm.line_crf import LineCrf, fit_crf, log_likelihood, viterbi
from tickloom.llm.quality_rules import (
    DEFAULT_CRF,
    apply_quality_rules,
    fit_line_labeller,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts, chars = Counter(trigrams), "".join(words)
    n_repeated = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, failed = sum(map(chars.count, "#*$%&|<>")), len(words) < max(
        50, 2 * n_repeated
    )
    return (
        len(words),
        len(chars),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def score(emissions, labels, switch_cost: float) -> float:
    return np.dot(emissions, labels) - switch_cost * np.count_nonzero(np.diff(labels))


@pytest.mark.parametrize("switch_cost", [-0.5, 0.0, 1.5])
def test_viterbi_finds_highest_scoring_label_sequence(switch_cost):
    for emissions in np.random.default_rng(0).normal(size=(30, 7)):
        best = max(
            product([False, True], repeat=7),
            key=lambda x: score(emissions, x, switch_cost),
        )
        assert tuple(viterbi(emissions.tolist(), switch_cost)) == best
    assert viterbi([], switch_cost) == [] and viterbi([0.0], switch_cost) == [True]


def test_log_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3, 5, 2))
    observed_labels = rng.integers(0, 2, (3, 5))

    def brute_force(params) -> float:
        total = 0.0
        for emissions, labels in zip(features @ params[:2], observed_labels):
            all_scores = [
                score(emissions, candidate, params[2])
                for candidate in product([0, 1], repeat=5)
            ]
            total += score(emissions, labels, params[2]) - np.logaddexp.reduce(
                all_scores
            )
        return total

    theta = np.array([0.7, -1.2, 0.4])
    value, gradient = log_likelihood(theta, features, observed_labels)
    numerical_gradient = [
        (brute_force(theta + step) - brute_force(theta - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert [value, *gradient] == pytest.approx(
        [brute_force(theta), *numerical_gradient], abs=1e-6
    )


def test_fit_crf_recovers_true_parameters():
    rng = np.random.default_rng(0)
    candidates = np.array(list(product([0, 1], repeat=4)))
    features = rng.normal(size=(4_000, 4, 2))
    scores = features @ [2.0, -1.0] @ candidates.T - 1.5 * np.count_nonzero(
        np.diff(candidates), axis=1
    )
    sampled_labels = candidates[(scores + rng.gumbel(size=scores.shape)).argmax(axis=1)]
    crf = fit_crf(features, sampled_labels, LineCrf((0.0, 0.0), 0.0))
    assert (*crf.weights, crf.switch_cost) == pytest.approx((2, -1, 1.5), rel=0.1)


def test_edge_case_metrics_match_reference():
    half_repeated = " ".join(f"w{n}" for n in [*range(15), *range(15), *range(15, 45)])
    extra_texts = [
        "a\na\n\n \n \na\r\na #|",
        "a b\nc a\nb c",
        half_repeated,
        half_repeated[: -len(" w44")],
    ]
    rows = make_edge_case_rows() + list(
        enumerate([*extra_texts, prose(1, 49), prose(1, 50)], 100)
    )
    docs = with_conflicting_columns(
        documents_from_rows(rows), "kept", "n_words", "label", "content"
    )
    result = apply_quality_rules(
        docs, fit_line_labeller(docs, make_labels([1, 0] * 4 + [None, 1]))
    )
    assert_rows(
        result.select("doc_id", *BASE_COLUMNS),
        [(n, *reference_metrics(text)) for n, text in rows],
    )
    assert result.filter("kept IS NULL OR kept AND base_failed").isEmpty()


@pytest.mark.parametrize("trained", [False, True])
def test_content_ratio_determines_whether_document_is_kept(trained):
    def make_menu(seed: int, n_words: int) -> str:
        return prose(seed, n_words).replace(" ", " | ")

    crf = DEFAULT_CRF
    if trained:
        examples = [(make_menu if n % 4 == 0 else prose)(n, 100) for n in range(80)]
        crf = fit_line_labeller(
            make_documents(examples), make_labels([0, 1, 1, 1] * 20)
        )
        assert crf != DEFAULT_CRF
    article = f"{make_menu(100, 5)}\n\n{prose(101, 60)}\nAll rights reserved."
    index_page = f"{prose(102, 24)}\n{make_menu(103, 24)}"
    result = apply_quality_rules(make_documents([article, index_page]), crf)
    expected = [(False, [0, 7], True), (False, [2, 3], False)]
    assert_rows(result.select("base_failed", "boilerplate_lines", "kept"), expected)


@pytest.mark.parametrize("texts", [[], [None, "\n"]])
def test_falls_back_to_default_crf_without_training_lines(texts):
    assert fit_line_labeller(make_documents(texts), make_labels([1, 0])) == DEFAULT_CRF
    assert_rows(
        apply_quality_rules(make_documents(texts)).select("kept"),
        [(False,)] * len(texts),
    )


def test_sample_documents_match_reference_metrics_and_labels(spark, medium_dir):
    rows = {
        row.doc_id: row
        for row in queries.line_quality_rules(spark, medium_dir).collect()
    }
    texts = run_corpus_sql("SELECT doc_id, text FROM documents", medium_dir)
    assert {n: row[1:7] for n, row in rows.items()} == {
        n: reference_metrics(text) for n, text in texts
    }
    labels = run_corpus_sql("SELECT doc_id, quality FROM labels", medium_dir)
    assert (
        np.mean(
            [
                rows[n].kept == quality
                for n, quality in labels
                if not rows[n].base_failed
            ]
        )
        >= 0.99
    )
