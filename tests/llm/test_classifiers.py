"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

import zlib

import numpy as np
import pytest

from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents,
    make_labels,
    make_edge_case_rows,
    prose,
    run_corpus_sql,
    documents_from_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.compression_classifier import fit_compression_classifier
from tickloom.llm.kneser_ney import fit_bigram_models
from tickloom.llm.toxicity import fit_toxicity_classifier
from tickloom.llm.training import (
    Calibration,
    sample_labelled_documents,
    training_labels,
    clean_labels,
)

parametrize_classifiers = pytest.mark.parametrize(
    "fit", [fit_compression_classifier, fit_toxicity_classifier]
)


def score_texts(classifier, texts) -> list[float]:
    return [
        row.score
        for row in classifier.score(make_documents(texts)).orderBy("doc_id").collect()
    ]


def make_text_with_phrase(seed: int, phrase: str) -> str:
    """Generate synthetic text with a phrase, such as a made-up insult, appended to each line."""
    return prose(seed, 60).replace(".", f" {phrase}.")


@pytest.mark.parametrize(
    ("query", "column", "threshold"),
    [
        (queries.compression_quality, "quality", 0.3),
        (queries.kneser_ney_toxicity, "toxic", 0.5),
    ],
)
def test_held_out_accuracy_and_recall_meet_targets(
    spark, medium_dir, query, column, threshold
):
    rows = query(spark, medium_dir).collect()
    labels = dict(run_corpus_sql(f"SELECT doc_id, {column} FROM labels", medium_dir))
    assert [(len(rows),)] == run_corpus_sql(
        "SELECT count(*) FROM documents", medium_dir
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean([label == predicted for label, predicted in held_out]) >= 0.95
    for target in (0, 1):
        assert (
            np.mean(
                [
                    predicted == target
                    for label, predicted in held_out
                    if label == target
                ]
            )
            >= 0.6
        )


def test_compression_classifier_separates_prose_from_spam_and_repetition():
    def make_text(seed: int) -> str:
        plain = prose(seed, 150)
        return [plain, plain.replace(" ", "$$$ "), plain, f"{plain.split()[1]} " * 150][
            seed % 4
        ]

    classifier = fit_compression_classifier(
        make_documents(map(make_text, range(120))), make_labels([1, 0] * 60)
    )
    scores = score_texts(
        classifier, [*map(make_text, range(200, 208)), prose(300, 20_000)]
    )
    assert [score > 0.5 for score in scores] == [True, False] * 4 + [True]


def test_toxicity_is_learned_from_words_stems_and_bigrams():
    # The insults are made up. "sour turnip" is toxic only in that word order.
    insults = ["Grobnak!", "sour turnip", "blargh{}"]
    toxic = [make_text_with_phrase(n, insults[n % 3].format(n)) for n in range(60)]
    non_toxic = [
        make_text_with_phrase(n, "turnip sour" if n % 3 == 1 else "so")
        for n in range(60, 180)
    ]
    classifier = fit_toxicity_classifier(
        make_documents(toxic + non_toxic), make_labels([1] * 60 + [0] * 120)
    )
    phrases = ["GROBNAK", "blarghest", "sour turnip", "turnip sour", "unheard"]
    scores = score_texts(
        classifier,
        [make_text_with_phrase(999, phrase) for phrase in phrases] + [None, " "],
    )
    assert [score > 0.5 for score in scores[:5]] == [True, True, True, False, False]
    assert scores[5:] == [0, 0]


def test_duplicated_toxic_text_does_not_make_neutral_words_toxic():
    # The insult is made up.
    toxic = [make_text_with_phrase(n, "grobnak") for n in [*range(20), *[0] * 100]]
    texts = toxic + [prose(n, 60) for n in range(200, 300)]
    classifier = fit_toxicity_classifier(
        make_documents(texts), make_labels([1] * 120 + [0] * 100)
    )
    assert score_texts(classifier, [prose(0, 60)])[0] < 0.1


def test_kneser_ney_probabilities_sum_to_one_and_agree_on_rare_tokens():
    counts = np.random.default_rng(0).integers(0, 9, (2, 6, 6))
    bigram_ids = np.array([1, 8, 9, 30])
    is_distinctive = np.arange(6) < 2
    bigram_counts = counts.reshape(2, -1)[:, bigram_ids]
    models = fit_bigram_models(
        counts.sum(axis=1),
        counts.sum(axis=2),
        is_distinctive,
        bigram_ids,
        bigram_counts,
    )
    matrices = [
        model.probabilities(*np.divmod(np.arange(36), 6)).reshape(6, 6)
        for model in models
    ]
    np.testing.assert_allclose([matrix.sum(axis=1) for matrix in matrices], 1)
    assert np.min(matrices) > 0
    assert np.ptp((matrices[0] / matrices[1])[2:5, 2:]) < 1e-12


@parametrize_classifiers
def test_scores_all_edge_case_rows(fit):
    docs = with_conflicting_columns(
        documents_from_rows(make_edge_case_rows()),
        "score",
        "label",
        "n_words",
        "size",
        "half",
        "family",
    )
    rows = (
        fit(docs, make_labels([1, 0, None, 1, 0, 7, 1, 0, 0, 1, 1]))
        .score(docs)
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert len({row.score for row in rows if row.doc_id == 10}) == 1
    assert {row.label for row in rows} == {"theirs"}


@parametrize_classifiers
def test_empty_training_data_yields_default_score(fit):
    classifier = fit(make_documents([]), make_labels([]))
    assert classifier.score(make_documents([])).count() == 0
    expected = 0.5 if fit is fit_compression_classifier else 1 / 3
    assert score_texts(classifier, ["some words"]) == [pytest.approx(expected)]


def test_excludes_held_out_conflicting_and_invalid_labels():
    labels = frame("doc_id long, toxic int", [(n, 1) for n in range(50)])
    expected = [(n, 1) for n in range(50) if zlib.crc32(str(n).encode()) % 5]
    assert_rows(training_labels(labels, "toxic"), expected)
    raw_labels = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 2), (None, 1), (5, 0)]
    assert_rows(
        clean_labels(frame("doc_id long, label int", raw_labels)), [(1, 1), (5, 0)]
    )


@pytest.mark.parametrize(
    ("max_documents", "max_bytes", "size"), [(7, 999, 7), (99, 55, 5)]
)
def test_sampling_respects_limits_without_truncating_texts(
    max_documents, max_bytes, size
):
    docs = make_documents(["0123456789"] * 30)
    sample = sample_labelled_documents(
        docs, make_labels([1] * 30), max_documents, max_bytes
    )
    assert_rows(sample.select("text"), [("0123456789",)] * size)


def test_calibration_recovers_logistic_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(5, 2, 20_000)
    outcomes = rng.random(20_000) < 1 / (1 + np.exp(4 - 0.8 * margins))
    curve = Calibration.fit(outcomes.astype(int), margins, np.full(20_000, 0.5))
    assert (*curve.slopes, curve.intercept) == pytest.approx(
        (0.8, 0, -4), rel=0.05, abs=1e-6
    )
