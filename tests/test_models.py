"""Test models for held-out performance against naive baselines, data leakage and persistence."""

import json
import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests.building import INF, NAN, frame
from tests.comparing import assert_rows, run_sql
from tickloom.jobs import credit
from tickloom.ml.scaling import FeaturePreprocessor, scale_features
from tickloom.ml.scoring import score
from tickloom.plans import TRAIN_TEST_CUTOFF
from tickloom.plans.common_sql import RETURNS
from tickloom.sources.catalog import table_path
from tickloom.sources.files import read_table
from tickloom.streaming.scoring import stream_score_reviews


def build_return_samples(data_dir: str, n_returns: int) -> list[tuple]:
    """Return (symbol, date, label, label date) for each sample with at least `n_returns` returns."""
    sql = f"""
        WITH {RETURNS}
        SELECT r.symbol, r.trade_date, later.daily_return, later.trade_date
        FROM returns r JOIN returns later ON later.symbol = r.symbol AND later.n = r.n + 1
        WHERE r.n >= {n_returns}"""
    return run_sql(sql, data_dir)[1]


def held_out(data_dir: str, label: str) -> list[tuple]:
    sql = f"SELECT review_id, {label} FROM credit_reviews WHERE reviewed_on >= '{TRAIN_TEST_CUTOFF}'"
    return run_sql(sql, data_dir)[1]


def relative_mae(rows) -> float:
    """Return the mean absolute error relative to a baseline that always predicts zero."""
    total_abs_error = sum(abs(row.label - row.prediction) for row in rows)
    return total_abs_error / sum(abs(row.label) for row in rows)


def mean_label(rows) -> float:
    return np.mean([row.label for row in rows if row.label is not None])


def test_saved_preprocessor_reproduces_training_set(spark, odd_dir, tmp_path):
    reviews_path = table_path(odd_dir, "credit_reviews")
    stored = credit.prepare_training_set(
        spark, reviews_path, str(tmp_path), TRAIN_TEST_CUTOFF
    )
    assert {"split=train", "split=test"} <= {
        entry.name for entry in (tmp_path / "rows").iterdir()
    }
    records = json.loads((tmp_path / "features.json").read_text())["features"]
    labelled = read_table(spark, reviews_path).filter(F.col("defaulted").isin(0, 1))
    recomputed = labelled.select(
        "review_id", FeaturePreprocessor.from_records(records).array()
    )
    assert_rows(recomputed, stored.select("review_id", "features").collect())


def test_scaling_uses_training_statistics_only():
    train = frame("x double", [(2.0,), (4.0,), (INF,)])
    test = frame("x double", [(8.0,), (NAN,)])
    assert_rows(scale_features(test, train, ["x"], "min_max"), [(3.0,), (None,)])


@pytest.fixture
def odd_arrays():
    arrays = [
        [2.0, 3.0],
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [INF, 1.0],
        [4.0, 5.0],
    ]
    return frame("id int, features array<double>", list(enumerate(arrays)))


def test_score_passes_only_valid_rows_to_batch_function(odd_arrays):
    def predict_product(batch):
        assert batch.shape[1] == 2 and np.isfinite(batch).all()
        return batch.prod(axis=1, keepdims=True)

    scored = score(odd_arrays, predict_product, "features", 2)
    assert_rows(scored.select("id", "prediction"), enumerate([6.0, *[None] * 6, 20.0]))


def test_score_supports_mllib_models(odd_arrays):
    train = frame(
        "x array<double>, label double", [([0, 0], 0), ([1, 0], 1), ([0, 1], 1)]
    )
    model = LinearRegression().fit(
        train.withColumn("features", array_to_vector(F.col("x")))
    )
    scored = score(odd_arrays, model, "features", 2)
    assert scored.dtypes == [*odd_arrays.dtypes, ("prediction", "double")]
    assert_rows(scored.select("id", "prediction"), enumerate([5.0, *[None] * 6, 9.0]))
