"""Shared training utilities for text classifiers: holdout split, sampling and calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import sanitized_text
from tickloom.session import materialize, create_small_df

NUM_FOLDS = 5
NEWTON_STEPS = 100


def is_holdout() -> Column:
    """Return whether a document is in the deterministic 20% holdout set used for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the rows outside the holdout set."""
    return labels.filter(~is_holdout()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping invalid values and conflicting labels."""
    valid = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    mean_labels = valid.groupBy("doc_id").agg(F.avg("label").alias("label"))
    return mean_labels.filter(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic sample of ``doc_id``, ``label`` and full ``text`` within both limits.

    Sampling uses only IDs and sizes, so only the selected texts are shuffled.
    """
    sizes = docs.groupBy("doc_id").agg(
        F.max(F.octet_length(sanitized_text())).alias("size")
    )
    labelled = sizes.join(clean_labels(labels), "doc_id")
    sampled_rows, remaining_bytes = [], max_bytes
    for doc_id, size, label in labelled.orderBy(F.xxhash64("doc_id")).take(
        max_documents
    ):
        if size <= remaining_bytes:
            sampled_rows.append((doc_id, label))
            remaining_bytes -= size
    sampled_ids = create_small_df(
        docs.sparkSession, sampled_rows, "doc_id long, label int"
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    return materialize(
        texts.groupBy("doc_id", "label").agg(F.max(sanitized_text()).alias("text"))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling from raw margins to the probability of label 1, with its mean training loss."""

    slopes: tuple[float, ...]
    intercept: float
    loss: float = 0.0

    @classmethod
    def fit(cls, labels: np.ndarray, *margins: np.ndarray) -> "Calibration":
        """Fit with damped Newton steps. Label smoothing keeps weights finite on separable classes."""
        if not len(labels):
            return cls((0.0,) * len(margins), 0.0)
        n_positive = labels.sum()
        features = np.column_stack(margins)
        targets = np.where(
            labels == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        means = features.mean(axis=0)
        scales = np.where(np.ptp(features, axis=0), features.std(axis=0), 1)
        design_matrix = np.column_stack(
            [(features - means) / scales, np.ones(len(features))]
        )

        def log_loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights
            return float(np.mean(np.logaddexp(0, logits) - targets * logits))

        weights = np.zeros(design_matrix.shape[1])
        for _ in range(NEWTON_STEPS):
            probs = _sigmoid(design_matrix @ weights)
            hessian = (
                design_matrix.T * (probs * (1 - probs))
            ) @ design_matrix + 1e-9 * np.eye(len(weights))
            step = np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
            while log_loss(weights + step) > log_loss(weights):
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-9:
                break
        slopes = weights[:-1] / scales
        return cls(
            tuple(slopes.tolist()),
            float(weights[-1] - slopes @ means),
            log_loss(weights),
        )

    def probability(self, *margins: Column) -> Column:
        terms = [
            margin * slope for margin, slope in zip(margins, self.slopes, strict=True)
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
