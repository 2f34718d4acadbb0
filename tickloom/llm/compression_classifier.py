"""Text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. Texts are compressed in
independent blocks; otherwise, back-references within a long text would dominate and the
dictionaries would have little effect. The size difference per input byte is calibrated to a
probability. Calibration also uses the overall compression ratio, since neither dictionary helps
much on highly repetitive text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickloom.llm.batches import Columns, add_columns, cache_per_worker, sanitized_text
from tickloom.llm.training import Calibration, sample_labelled_documents

BLOCK_BYTES = 1024
LEVEL = 3
FEATURE_COLUMNS = ("size_difference", "compression_ratio")


@dataclass(frozen=True)
class CompressionClassifier:
    """Fitted model with two dictionaries and a calibration from features to a probability."""

    good: bytes
    bad: bytes
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``FEATURE_COLUMNS`` for each full text and ``score``, the probability it is good.

        Rows are scored independently without a shuffle, so duplicates and ties get the same score.
        Features are 0 for null or empty text. Existing columns with the same names are overwritten.
        """
        score = self.calibration.probability(*map(F.col, FEATURE_COLUMNS))
        return _with_compression_features(docs, self.good, self.bad).withColumn(
            "score", score
        )


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    dictionary_bytes: int = 64 * 1024,
    max_documents: int = 5_000,
    max_bytes: int = 16 * 1024 * 1024,
) -> CompressionClassifier:
    """Fit a classifier on the documents whose ``label`` in ``labels`` is 1 (good) or 0 (bad).

    Training uses a sample of at most ``max_documents`` full texts and ``max_bytes`` in total.
    Calibration uses out-of-fold features from a two-fold split. A class with no text gets an
    empty dictionary, and if there are no labels every score is 0.5.
    """
    # Assign folds by text hash so that duplicates land in the same fold.
    fold_col = F.pmod(F.xxhash64("text"), F.lit(2)).alias("half")
    sample_df = sample_labelled_documents(docs, labels, max_documents, max_bytes)
    rows = sorted(
        set(sample_df.select(F.xxhash64("text"), fold_col, "label", "text").collect())
    )
    calibration_rows = []
    for fold in (0, 1):
        dictionaries = _train_dictionaries(
            [row for row in rows if row.half != fold], dictionary_bytes
        )
        features_df = _with_compression_features(
            sample_df.filter(fold_col == fold), *dictionaries
        )
        calibration_rows += features_df.select("label", *FEATURE_COLUMNS).collect()
    calibration = Calibration.fit(
        *np.array(sorted(calibration_rows)).reshape(-1, 1 + len(FEATURE_COLUMNS)).T
    )
    return CompressionClassifier(
        *_train_dictionaries(rows, dictionary_bytes), calibration
    )


def _split_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _train_dictionaries(rows: Sequence[Row], dict_size: int) -> list[bytes]:
    """Train the good and bad dictionaries, falling back to raw text if there is too little data."""
    dictionaries = []
    for label in (1, 0):
        blocks = [
            b
            for row in rows
            if row.label == label
            for b in _split_blocks(row.text.encode())
        ]
        try:
            dict_data = zstandard.train_dictionary(
                dict_size, blocks, k=200, d=8, level=LEVEL
            ).as_bytes()
        except zstandard.ZstdError:
            dict_data = b"".join(blocks)[-dict_size:]
        dictionaries.append(dict_data)
    return dictionaries


def _build_compressors(*dictionaries: bytes) -> list[zstandard.ZstdCompressor]:
    zstd_dicts = map(zstandard.ZstdCompressionDict, dictionaries)
    return [
        zstandard.ZstdCompressor(LEVEL, zstd_dict, write_dict_id=False)
        for zstd_dict in zstd_dicts
    ]


def _with_compression_features(
    docs: DataFrame, good_dict: bytes, bad_dict: bytes
) -> DataFrame:
    compressors = cache_per_worker(
        docs.sparkSession, _build_compressors, good_dict, bad_dict
    )

    def compute_features(texts: pa.Array) -> Columns:
        text_blocks = [
            _split_blocks(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        raw_sizes = np.maximum([sum(map(len, blocks)) for blocks in text_blocks], 1)
        good_ratio, bad_ratio = (
            np.array(
                [
                    sum(map(len, map(compressor.compress, blocks)))
                    for blocks in text_blocks
                ]
            )
            / raw_sizes
            for compressor in compressors()
        )
        return [bad_ratio - good_ratio, (bad_ratio + good_ratio) / 2]

    return add_columns(
        docs,
        compute_features,
        [sanitized_text()],
        ", ".join(f"{name} double" for name in FEATURE_COLUMNS),
    )
