"""Document quality filtering based on length, repetition and boilerplate.

Two base rules check length and repetition. A conditional random field (CRF) then labels each
non-blank line as content or boilerplate, and a threshold is applied to the fraction of words in
content lines. Line labels depend only on their own document, so duplicate documents get the same
result and no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import Columns, add_columns, map_batches, sanitized_text
from tickloom.llm.line_crf import LineCrf, fit_crf
from tickloom.llm.training import sample_labelled_documents
from tickloom.llm.words import (
    Words,
    span_mask,
    counts_to_offsets,
    concat_ranges,
    encode_tuples,
)

REPEAT_NGRAM_SIZE = 3
# Phrases typical of site navigation, banners and legal notices.
BOILERPLATE_PATTERN = (
    "all rights reserved|copyright|licensed under|released under|privacy policy|terms of use"
    "|cookie|sign in|subscribe|click here"
)
BYTE_CLASSES = {
    "symbol": b"#*$%&|<>",
    "capital": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "exclamation": b"!",
    "continuation": bytes(range(0x80, 0xC0)),
}
# Initial line feature weights, before training. Positive weights favour the content label.
RULE_WEIGHTS = {
    "constant": 0.0,
    "log_words": 0.7,
    "ends_sentence": 1.0,
    "symbols_per_word": -12.0,
    "exclamations_per_word": -4.0,
    "capital_share": -5.0,
    "digit_share": -5.0,
    "repeated_word_share": -2.0,
    "repeats_earlier_line": -4.0,
    "cues_per_ten_words": -6.0,
}
DEFAULT_CRF = LineCrf(tuple(RULE_WEIGHTS.values()), switch_cost=1.0)
CHAIN_LINES, MAX_RUN_LINES = 16, 6
METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    content_share double, boilerplate_lines array<int>"""


def apply_quality_rules(
    docs: DataFrame,
    crf: LineCrf = DEFAULT_CRF,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add per-document quality metrics and the ``base_failed`` and ``kept`` flags.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: the number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in trigrams that occur more than once in the text.
    - ``boilerplate_lines``: the 0-based numbers of the lines labelled as boilerplate.
    - ``content_share``: the fraction of words in the remaining lines.

    Null or empty text has zero metrics and fails. Text exactly at a threshold passes. Duplicate
    rows get the same result, and existing columns named like an output column are overwritten.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        lines = _LineStats(texts)
        is_content = crf.decode(lines.features(), lines.bounds)
        n_words = lines.per_text(lines.n_words)
        boilerplate_lines = (
            counts_to_offsets(lines.per_text(~is_content)),
            lines.numbers[~is_content],
        )
        return [
            n_words,
            lines.per_text(lines.n_chars),
            lines.per_text(lines.n_bytes["symbol"]),
            lines.per_text(lines.is_repeat),
            lines.per_text(lines.n_repeat_words),
            lines.per_text(lines.n_words * is_content) / np.maximum(n_words, 1),
            pa.ListArray.from_arrays(*boilerplate_lines),
        ]

    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    return add_columns(
        docs, compute_metrics, [sanitized_text()], METRICS_SCHEMA
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("content_share") >= min_content_share),
        }
    )


def fit_line_labeller(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_bytes: int = 4 * 1024 * 1024,
) -> LineCrf:
    """Train the line CRF on documents whose ``label`` in ``labels`` is 1 (good) or 0 (bad).

    Line-level labels are unavailable, so weak labels are used: a line is content if its document is
    good, unless it is a duplicate line or a short notice. Runs of lines from different documents
    are concatenated so the CRF sees label transitions. Training uses a sample of at most
    ``max_documents`` whole documents and ``max_bytes`` in total. The model is initialized from
    ``DEFAULT_CRF``, which is returned unchanged if there are no labels.
    """

    def build_examples(
        doc_ids: pa.Array, doc_labels: pa.Array, texts: pa.Array
    ) -> Columns:
        lines = _LineStats(texts)
        features = lines.features()
        is_notice = features[:, list(RULE_WEIGHTS).index("cues_per_ten_words")] > 0.5
        is_content = (
            (doc_labels.to_numpy()[lines.owners] == 1) & ~lines.is_repeat & ~is_notice
        )
        return [doc_ids.take(lines.owners), lines.numbers, is_content, *features.T]

    sample = sample_labelled_documents(docs, labels, max_documents, max_bytes)
    feature_schema = ", ".join(f"{name} double" for name in RULE_WEIGHTS)
    examples = map_batches(
        sample,
        build_examples,
        f"doc_id long, line long, content boolean, {feature_schema}",
    )
    table = examples.toArrow().sort_by([("doc_id", "ascending"), ("line", "ascending")])
    chains = _build_training_chains(len(table))
    if not chains.size:
        return DEFAULT_CRF
    features = np.column_stack([table[name].to_numpy() for name in RULE_WEIGHTS])
    return fit_crf(
        features[chains], table["content"].to_numpy()[chains].astype(float), DEFAULT_CRF
    )


def _build_training_chains(n_lines: int) -> np.ndarray:
    """Split line indices into short runs, shuffle the runs and reshape into equal-length chains."""
    rng = np.random.default_rng(0)
    run_offsets = counts_to_offsets(rng.integers(1, MAX_RUN_LINES + 1, n_lines))
    run_offsets = np.append(run_offsets[run_offsets < n_lines], n_lines)
    order = rng.permutation(len(run_offsets) - 1)
    shuffled_indices = concat_ranges(run_offsets[order], np.diff(run_offsets)[order])
    return shuffled_indices[: n_lines - n_lines % CHAIN_LINES].reshape(-1, CHAIN_LINES)


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[bounds])


def _count_byte_classes(words: Words) -> np.ndarray:
    """Count the bytes in each of the ``BYTE_CLASSES`` per text."""
    n_classes = len(BYTE_CLASSES) + 1
    class_lookup = np.zeros(256, np.uint8)
    for class_id, members in enumerate(BYTE_CLASSES.values(), 1):
        class_lookup[list(members)] = class_id
    class_ids = np.frombuffer(
        words.data.tobytes().translate(class_lookup.tobytes()), np.uint8
    )
    positions = np.flatnonzero(class_ids > 0)
    n_texts = len(words.offsets) - 1
    text_indices = np.repeat(
        np.arange(n_texts), np.diff(np.searchsorted(positions, words.offsets))
    )
    counts = np.bincount(
        text_indices * n_classes + class_ids[positions], minlength=n_texts * n_classes
    )
    return counts.reshape(n_texts, n_classes)[:, 1:]


def _repeated_ngram_mask(words: Words, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words in n-grams that repeat within a text delimited by ``bounds``."""
    word_ids, _ = words.numbered()
    n_ngrams = np.maximum(np.diff(bounds) - REPEAT_NGRAM_SIZE + 1, 0)
    starts = concat_ranges(bounds[:-1], n_ngrams)
    text_indices = np.repeat(np.arange(len(n_ngrams)), n_ngrams)
    ngram_keys = encode_tuples(
        [
            text_indices,
            *[word_ids[starts + offset] for offset in range(REPEAT_NGRAM_SIZE)],
        ]
    )
    order = np.argsort(ngram_keys)
    duplicates = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    return span_mask(repeat_starts, repeat_starts + REPEAT_NGRAM_SIZE, len(words))


class _LineStats:
    """Statistics for each non-blank line in a batch. ``owners`` maps each line to its text."""

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts, "\n")
        all_lines = lines_by_text.flatten()
        line_offsets = counts_to_offsets(lines_by_text.value_lengths().to_numpy())
        words = Words.of(all_lines)
        non_blank = np.flatnonzero(words.counts)
        self.bounds = np.searchsorted(non_blank, line_offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.numbers = non_blank - line_offsets[self.owners]
        self.texts = all_lines.take(non_blank)
        self.n_words = words.counts[non_blank]
        self.n_bytes = dict(
            zip(BYTE_CLASSES, _count_byte_classes(words)[non_blank].T, strict=True)
        )
        word_bytes = _segment_sums(words.ends - words.starts, words.bounds)[non_blank]
        self.n_chars = word_bytes - self.n_bytes["continuation"]
        self.last_bytes = words.data[words.ends[words.bounds[non_blank + 1] - 1] - 1]
        repeat_mask = _repeated_ngram_mask(words, words.bounds[line_offsets])
        self.n_repeat_words = _segment_sums(repeat_mask, words.bounds)[non_blank]
        line_keys = encode_tuples(
            [self.owners, self.texts.dictionary_encode().indices.to_numpy()]
        )
        self.is_repeat = np.ones(len(non_blank), bool)
        self.is_repeat[np.unique(line_keys, return_index=True)[1]] = False

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return _segment_sums(values, self.bounds)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in ``RULE_WEIGHTS`` order."""
        n_boilerplate_matches = pc.count_substring_regex(
            self.texts, BOILERPLATE_PATTERN, ignore_case=True
        ).to_numpy()
        columns = {
            "constant": np.ones(len(self.n_words)),
            "log_words": np.log(self.n_words),
            "ends_sentence": np.isin(self.last_bytes, list(b'.?"')),
            "symbols_per_word": np.minimum(self.n_bytes["symbol"] / self.n_words, 1),
            "exclamations_per_word": np.minimum(
                self.n_bytes["exclamation"] / self.n_words, 1
            ),
            "capital_share": self.n_bytes["capital"] / self.n_chars,
            "digit_share": self.n_bytes["digit"] / self.n_chars,
            "repeated_word_share": self.n_repeat_words / self.n_words,
            "repeats_earlier_line": self.is_repeat,
            "cues_per_ten_words": np.minimum(
                10 * n_boilerplate_matches / self.n_words, 1
            ),
        }
        return np.column_stack([columns[name] for name in RULE_WEIGHTS])
