"""Toxicity scoring based on the likelihood ratio of toxic and non-toxic language models.

Counts are computed in Spark over all labelled documents, without sampling. Words are lower-cased
and stripped of surrounding punctuation. Common or distinctive words get their own token. Other
words fall back to their stem if it is distinctive, which covers unseen forms of an insult. All
remaining words map to a single out-of-vocabulary token.
"""

import math
from dataclasses import dataclass, replace
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    Columns,
    add_columns,
    map_batches,
    materialize_and_free_shuffles,
    sanitized_text,
)
from tickloom.llm.kneser_ney import BigramModel, fit_bigram_models
from tickloom.llm.matching import join_lookup
from tickloom.llm.minmax_hash import hash_shingles, compute_signatures
from tickloom.llm.training import Calibration, clean_labels
from tickloom.llm.words import Words, hash_spans, mix64, to_raw_bytes

STEM_CHARS = 5
STRIP_CHARS = punctuation + "«»‘’“”„…–—¿¡"
# Special token IDs: start of text (OPENING) and out of vocabulary (RARE).
OPENING, RARE, N_SPECIAL = 0, 1, 2
# Candidate priors for margin = log-likelihood ratio / (length + prior). The best fit is used.
LENGTH_PRIORS = (1, 16, 64, 256)
COUNTS_SCHEMA = (
    "key long, ordinary long, toxic long, ordinary_texts long, toxic_texts long"
)
LIKELIHOOD_SCHEMA = (
    "n_words long, ordinary_log_likelihood double, toxic_log_likelihood double"
)


@dataclass(frozen=True)
class PruningConfig:
    """Pruning thresholds that bound the size of the models.

    A word or stem is distinctive if it appears in at least ``min_texts`` documents and its rate in
    one class exceeds ``min_ratio`` times its rate in the other, with a G statistic of at least
    ``min_evidence``. Smaller ratios arise from the mix of languages and topics alone. Bigrams are
    far more numerous, so they require twice the evidence. Only the top ``max_distinctive`` tokens
    and bigrams are retained.
    """

    min_texts: int = 3
    min_ratio: float = 2.0
    min_evidence: float = 8.0
    max_distinctive: int = 200_000
    common_words: int = 1_000


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted classifier: sorted token hashes, non-toxic and toxic models, and a calibration."""

    vocabulary: np.ndarray
    models: list[BigramModel]
    length_prior: int = 1
    calibration: Calibration = Calibration((0.0,), 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, both log-likelihoods and a toxicity ``score`` for each full text.

        Rows are scored independently without a shuffle, so duplicates and ties get equal scores.
        Null or empty texts have no words and score 0. Existing columns with the same names are
        overwritten.
        """

        def compute_log_likelihoods(texts: pa.Array) -> Columns:
            doc_indices, prev_tokens, tokens = _extract_bigrams(texts, self.vocabulary)
            log_probs = [
                np.log(model.probabilities(prev_tokens, tokens))
                for model in self.models
            ]
            return [
                np.bincount(doc_indices, weights, len(texts))
                for weights in (None, *log_probs)
            ]

        log_ratio = F.col("toxic_log_likelihood") - F.col("ordinary_log_likelihood")
        score = self.calibration.probability(
            log_ratio / (F.col("n_words") + self.length_prior)
        )
        likelihoods = add_columns(
            docs, compute_log_likelihoods, [sanitized_text()], LIKELIHOOD_SCHEMA
        )
        return likelihoods.withColumn(
            "score", F.when(F.col("n_words") > 0, score).otherwise(0.0)
        )


def fit_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    pruning: PruningConfig = PruningConfig(),
    max_calibration_documents: int = 20_000,
) -> ToxicityClassifier:
    """Train on the documents whose ``label`` in ``labels`` is 1 (toxic) or 0 (non-toxic).

    Exact duplicates and most near-duplicates count once. Only calibration uses a sample, capped at
    ``max_calibration_documents``. If there are no toxic examples, no text is scored as toxic.
    """
    examples = _deduplicate_examples(docs, labels)
    class_counts = examples.agg(
        *[F.count_if(F.col("label") == label) for label in (0, 1)]
    ).first()
    vocabulary, is_distinctive = _build_vocabulary(examples, pruning)
    models = _fit_bigram_models(examples, vocabulary, is_distinctive, pruning)
    classifier = ToxicityClassifier(vocabulary, models)
    if not class_counts[1]:
        return replace(
            classifier, calibration=Calibration((0.0,), -math.log(class_counts[0] + 2))
        )

    stride = -(-sum(class_counts) // max_calibration_documents)
    sample = classifier.score(
        examples.filter(F.pmod(F.xxhash64("text"), F.lit(stride)) == 0)
    )
    calibration_data = sample.drop("text", "score")
    rows = calibration_data.orderBy(F.xxhash64(*calibration_data.columns)).take(
        max_calibration_documents
    )
    label, n_words, ordinary_ll, toxic_ll = np.array(rows).reshape(-1, 4).T
    calibrations = {
        n: Calibration.fit(label, (toxic_ll - ordinary_ll) / (n_words + n))
        for n in LENGTH_PRIORS
    }
    best_prior = min(calibrations, key=lambda n: calibrations[n].loss)
    return replace(
        classifier, length_prior=best_prior, calibration=calibrations[best_prior]
    )


def _deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep one ``text`` per ``label`` and near-duplicate group, dropping texts with no words."""

    def compute_dedup_keys(texts: pa.Array) -> Columns:
        signatures = compute_signatures(
            *hash_shingles(texts, width=3), n_permutations=1
        )
        return [np.ascontiguousarray(signatures).view(np.int64).ravel()]

    labelled = join_lookup(
        docs.select("doc_id", "text"), clean_labels(labels), ["doc_id"]
    )
    texts = add_columns(
        labelled.select("label", sanitized_text()),
        compute_dedup_keys,
        ["text"],
        "family long",
    )
    duplicate_groups = texts.filter("family != 0").groupBy("label", "family")
    return materialize_and_free_shuffles(
        duplicate_groups.agg(F.max("text").alias("text")).drop("family")
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = to_raw_bytes(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's document and term indices, and each distinct term's word and stem keys.

    Word keys are even and stem keys are odd.
    """
    words = Words.of(texts)
    term_indices, terms = words.numbered()
    normalized = pc.utf8_trim(pc.utf8_lower(terms), STRIP_CHARS)
    stems = pc.utf8_slice_codeunits(normalized, 0, STEM_CHARS)
    doc_indices = np.repeat(np.arange(len(texts)), words.counts)
    keys = _hash_strings(normalized) << 1, mix64(_hash_strings(stems)) | 1
    return doc_indices, term_indices, *[key.view(np.int64) for key in keys]


def _extract_bigrams(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, previous token ID and token ID for each word."""
    doc_indices, term_indices, *keys = _tokenize(texts)
    vocab_indices = pc.coalesce(
        *[pc.index_in(key, pa.array(vocabulary)) for key in keys]
    )
    tokens = (
        vocab_indices.fill_null(RARE - N_SPECIAL).to_numpy().astype(np.int64)
        + N_SPECIAL
    )[term_indices]
    return (
        doc_indices,
        np.where(np.diff(doc_indices, prepend=-1), OPENING, np.roll(tokens, 1)),
        tokens,
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _count_by_class(
    keys: np.ndarray, doc_indices: np.ndarray, labels: np.ndarray
) -> Columns:
    """Return the distinct keys with their occurrence counts and document frequencies per class."""
    encoded = pa.array(keys).dictionary_encode()
    key_doc_pairs = encoded.indices.to_numpy() * np.int64(len(labels)) + doc_indices
    columns = [encoded.dictionary]
    for pairs in (key_doc_pairs, _sorted_unique(key_doc_pairs)):
        key_index, doc_index = np.divmod(pairs, len(labels))
        counts = np.bincount(
            2 * key_index + labels[doc_index], minlength=2 * len(encoded.dictionary)
        )
        columns += [counts[0::2], counts[1::2]]
    return columns


def _sum_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in partial_counts.columns[1:]]
    )


def _g_statistic(count_a: Column, count_b: Column, odds: float) -> Column:
    """Return the one-sided G statistic if ``count_a > odds * count_b``, and 0 otherwise."""
    expected_b = (count_a + count_b) / (1 + odds)
    log_ratio = count_a * F.log(count_a / (odds * expected_b))
    log_ratio += F.when(count_b > 0, count_b * F.log(count_b / expected_b)).otherwise(
        0.0
    )
    return F.when(count_a > odds * count_b, 2 * log_ratio).otherwise(0.0)


def _select_distinctive_keys(
    counts: DataFrame, count_columns: tuple[str, str], pruning: PruningConfig
) -> np.ndarray:
    """Select the keys whose rates in ``count_columns`` differ significantly between classes.

    Returns a matrix with three rows: sorted keys, non-toxic counts and toxic counts.
    """
    n_ordinary, n_toxic = (
        n or 1 for n in counts.agg(*map(F.sum, count_columns)).first()
    )
    ordinary, toxic = map(F.col, count_columns)
    evidence = _g_statistic(toxic, ordinary, pruning.min_ratio * n_toxic / n_ordinary)
    evidence += _g_statistic(ordinary, toxic, pruning.min_ratio * n_ordinary / n_toxic)
    frequent = counts.filter(
        F.col("ordinary_texts") + F.col("toxic_texts") >= pruning.min_texts
    )
    significant = frequent.withColumn("evidence", evidence).filter(
        evidence >= pruning.min_evidence
    )
    top_keys = significant.orderBy(F.desc("evidence"), "key").limit(
        pruning.max_distinctive
    )
    return _to_sorted_matrix(top_keys.select("key", "ordinary", "toxic"))


def _to_sorted_matrix(small_df: DataFrame) -> np.ndarray:
    return np.array(
        [column.to_numpy() for column in small_df.toArrow().sort_by("key").columns]
    )


def _build_vocabulary(
    examples: DataFrame, pruning: PruningConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys for common words and distinctive words and stems, plus a distinctive-token mask."""

    def count_terms(labels: pa.Array, texts: pa.Array) -> Columns:
        doc_indices, term_indices, word_keys, stem_keys = _tokenize(texts)
        # Within a document, count each word once and each stem once per distinct word form.
        word_keys, first_indices, form_ids = np.unique(
            word_keys, return_index=True, return_inverse=True
        )
        form_ids, doc_indices = np.divmod(
            _sorted_unique(form_ids[term_indices] * len(texts) + doc_indices),
            len(texts),
        )
        keys = np.concatenate([word_keys[form_ids], stem_keys[first_indices][form_ids]])
        return _count_by_class(keys, np.tile(doc_indices, 2), labels.to_numpy())

    counts = _sum_counts(map_batches(examples, count_terms, COUNTS_SCHEMA))
    counts = materialize_and_free_shuffles(
        counts.filter("ordinary_texts + toxic_texts > 1")
    )
    distinctive_keys = _select_distinctive_keys(counts, ("ordinary", "toxic"), pruning)[
        0
    ]
    words_by_frequency = counts.filter("key % 2 = 0").orderBy(
        -(F.col("ordinary") + F.col("toxic")), "key"
    )
    common_keys = _to_sorted_matrix(
        words_by_frequency.limit(pruning.common_words).select("key")
    )[0]
    vocabulary = np.union1d(distinctive_keys, common_keys)
    return vocabulary, np.append(
        np.zeros(N_SPECIAL, bool), np.isin(vocabulary, distinctive_keys)
    )


def _fit_bigram_models(
    examples: DataFrame,
    vocabulary: np.ndarray,
    is_distinctive: np.ndarray,
    pruning: PruningConfig,
) -> list[BigramModel]:
    vocab_size = len(is_distinctive)

    def count_bigrams(labels: pa.Array, texts: pa.Array) -> Columns:
        doc_indices, prev_tokens, tokens = _extract_bigrams(texts, vocabulary)
        return _count_by_class(
            prev_tokens * vocab_size + tokens, doc_indices, labels.to_numpy()
        )

    counts = materialize_and_free_shuffles(
        _sum_counts(map_batches(examples, count_bigrams, COUNTS_SCHEMA))
    )
    # Marginal counts: keys below vocab_size count a token's occurrences, the rest its use as context.
    marginal_keys = F.array(
        F.col("key") % vocab_size, F.expr(f"key div {vocab_size}") + vocab_size
    )
    marginals = _to_sorted_matrix(
        _sum_counts(
            counts.select(F.explode(marginal_keys).alias("key"), "ordinary", "toxic")
        )
    )
    totals = np.zeros((2, 2 * vocab_size))
    totals[:, marginals[0]] = marginals[1:]
    bigram_pruning = replace(pruning, min_evidence=2 * pruning.min_evidence)
    bigrams = _select_distinctive_keys(
        counts, ("ordinary_texts", "toxic_texts"), bigram_pruning
    )
    return fit_bigram_models(
        totals[:, :vocab_size],
        totals[:, vocab_size:],
        is_distinctive,
        bigrams[0],
        bigrams[1:],
    )
