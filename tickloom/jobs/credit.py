"""Jobs that predict an issuer's default, grade and borrowing spread from credit review ratios.

Reviews before the cutoff form the training set. The rest form the test set and are only scored.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import double_literal
from tickloom.functions.numeric import finite_or_null, is_finite
from tickloom.ml.calibration import IsotonicCurve
from tickloom.ml.diagnostics import feature_importance
from tickloom.ml.explanations import shapley_values, impute_with_baselines
from tickloom.ml.metrics import rmse
from tickloom.ml.models import Classifier, Regressor, publish
from tickloom.ml.nearest import find_nearest_neighbours
from tickloom.ml.scaling import FeaturePreprocessor, FeatureTransform, fit_scales
from tickloom.ml.training import (
    Boosting,
    Network,
    TrainingSet,
    fit_boosted_classifier,
    fit_boosted_regressor,
    fit_logistic,
    fit_neural_classifier,
    validation_errors,
)
from tickloom.operators.lookup import LookupTable
from tickloom.session import materialize, create_small_df
from tickloom.sources import filesystem
from tickloom.sources.catalog import read_raw
from tickloom.sources.files import read_table, write_and_read_back

FEATURES = ("leverage", "liquidity", "margin", "growth", "firm_age")
SPREAD_COLUMN = "spread_bp"
TUNING_REPORT_SCHEMA = """
    max_depth int, n_trees int, n_train bigint, n_valid bigint, baseline_rmse double,
    valid_rmse double, chosen boolean, test_rmse double"""


def split_reviews(reviews: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split reviews into those before ``cutoff`` and those on or after it."""
    is_before_cutoff = F.col("reviewed_on") < cutoff
    return reviews.filter(is_before_cutoff), reviews.filter(~is_before_cutoff)


def _read_reviews(spark: SparkSession, reviews: str) -> DataFrame:
    return read_raw(spark, reviews, "credit_reviews")


def _filter_valid_outcomes(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("defaulted").isin(0, 1))


def _filter_valid_spreads(reviews: DataFrame) -> DataFrame:
    return reviews.filter(is_finite(SPREAD_COLUMN))


def _build_training_set(
    train: DataFrame, label: str, preprocessor: FeaturePreprocessor | None = None
) -> TrainingSet:
    return TrainingSet.build(train, FEATURES, label, ["review_id"], preprocessor)


def prepare_training_set(
    spark: SparkSession, reviews: str, output: str, cutoff: date
) -> DataFrame:
    """Write labelled reviews as imputed, clipped and scaled feature arrays.

    ``output/rows`` is partitioned by ``split``. ``output/features.json`` stores each feature's
    quantiles, mean and standard deviation so that new rows can be preprocessed the same way.
    """
    labelled = _filter_valid_outcomes(_read_reviews(spark, reviews))
    train, _ = split_reviews(labelled, cutoff)
    preprocessor = FeaturePreprocessor.fit(train, FEATURES)
    prepared = labelled.select(
        "review_id",
        F.when(F.col("reviewed_on") < cutoff, "train").otherwise("test").alias("split"),
        preprocessor.array().alias("features"),
        F.col("defaulted").cast("double").alias("label"),
    )
    stored = write_and_read_back(prepared, f"{output}/rows", partition_by=["split"])
    feature_metadata = {"features": preprocessor.to_records()}
    filesystem.publish_json(spark, f"{output}/features.json", feature_metadata)
    return stored


def classify_defaults(
    spark: SparkSession,
    reviews: str,
    model: str,
    cutoff: date,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train boosted trees, save them to ``model`` and predict test-set default probabilities.

    The probability and prediction are null unless the training set contains both classes.
    """
    train, test = split_reviews(_read_reviews(spark, reviews), cutoff)
    fitted = fit_boosted_classifier(
        _build_training_set(_filter_valid_outcomes(train), "defaulted"), boosting
    )
    scored = publish(spark, fitted, model).transform(test)
    probability = F.get("probabilities", 1)
    prediction = (probability > 0.5).cast("int")
    return scored.select(
        "review_id",
        "defaulted",
        probability.alias("probability"),
        prediction.alias("prediction"),
    )


def _fit_and_predict_grades(
    reviews: DataFrame,
    model: str,
    cutoff: date,
    fit: Callable[[TrainingSet], Classifier],
) -> DataFrame:
    train, test = split_reviews(reviews, cutoff)
    classifier = publish(
        reviews.sparkSession, fit(_build_training_set(train, "grade")), model
    )
    return classifier.transform(test).select(
        "review_id", "grade", "prediction", "confidence"
    )


def grade_with_trees(
    spark: SparkSession,
    reviews: str,
    model: str,
    cutoff: date,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train boosted trees, save them to ``model`` and predict grades for the test set."""
    fit = partial(fit_boosted_classifier, boosting=boosting)
    return _fit_and_predict_grades(_read_reviews(spark, reviews), model, cutoff, fit)


def grade_with_network(
    spark: SparkSession,
    reviews: str,
    model: str,
    cutoff: date,
    network: Network = Network(),
) -> DataFrame:
    """Train a neural network, save it to ``model`` and predict grades for the test set."""
    fit = partial(fit_neural_classifier, network=network)
    return _fit_and_predict_grades(_read_reviews(spark, reviews), model, cutoff, fit)


def logistic_baseline(
    spark: SparkSession, reviews: str, cutoff: date, penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression to predict default and return its coefficients.

    Features are mean-imputed and standardised but not clipped. The result is empty unless the
    training set contains both classes.
    """
    train, _ = split_reviews(
        _filter_valid_outcomes(_read_reviews(spark, reviews)), cutoff
    )
    transforms = [
        FeatureTransform(
            scale.name, median=scale.mean, mean=scale.mean, stddev=scale.stddev
        )
        for scale in fit_scales(train, FEATURES)
    ]
    training_set = _build_training_set(
        train, "defaulted", FeaturePreprocessor(tuple(transforms))
    )
    terms = [
        (term, float(weight), training_set.size)
        for fitted in fit_logistic(training_set, penalty).stages
        for term, weight in [
            *zip(FEATURES, fitted.coefficients),
            ("intercept", fitted.intercept),
        ]
    ]
    return create_small_df(
        spark, terms, "term string, coefficient double, n_train bigint"
    )


def train_spread_model(
    spark: SparkSession,
    reviews: str,
    model: str,
    cutoff: date,
    boosting: Boosting = Boosting(),
) -> None:
    """Train boosted trees to predict the borrowing spread and save them to ``model``."""
    train, _ = split_reviews(
        _filter_valid_spreads(_read_reviews(spark, reviews)), cutoff
    )
    fit_boosted_regressor(_build_training_set(train, SPREAD_COLUMN), boosting).save(
        spark, model
    )


def _fit_with_mean_imputation(
    train: DataFrame, boosting: Boosting
) -> tuple[Regressor, dict[str, float]]:
    """Fit a spread regressor and return it with the feature means used for imputation."""
    means = {scale.name: scale.mean or 0.0 for scale in fit_scales(train, FEATURES)}
    training_set = _build_training_set(
        impute_with_baselines(train, means), SPREAD_COLUMN
    )
    return fit_boosted_regressor(training_set, boosting), means


def explain_spreads(
    spark: SparkSession, reviews: str, cutoff: date, boosting: Boosting = Boosting()
) -> DataFrame:
    """Compute feature importance for a boosted-tree spread model.

    Importance is the increase in test RMSE when a feature is replaced with its ``train_mean``,
    which is also used to impute missing values.
    """
    train, test = split_reviews(
        _filter_valid_spreads(_read_reviews(spark, reviews)), cutoff
    )
    model, means = _fit_with_mean_imputation(train, boosting)
    importance = feature_importance(
        model, impute_with_baselines(test, means), means, rmse(SPREAD_COLUMN)
    )
    return importance.withColumnsRenamed(
        {
            "replacement": "train_mean",
            "base_error": "base_rmse",
            "replaced_error": "replaced_rmse",
        }
    )


def explain_predictions(
    spark: SparkSession,
    reviews: str,
    output: str,
    cutoff: date,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Predict spreads for the test set and explain each prediction with Shapley values.

    The training means are the feature baselines, and are saved with the model to ``output/model``.
    Shapley values are written to ``output/contributions``, which is empty without training data.
    """
    train, test = split_reviews(_read_reviews(spark, reviews), cutoff)
    fitted, means = _fit_with_mean_imputation(_filter_valid_spreads(train), boosting)
    model = publish(spark, fitted, f"{output}/model")
    path = f"{output}/model/baselines.json"
    filesystem.publish_json(spark, path, means)
    contributions = shapley_values(
        model, test, "review_id", filesystem.read_json(spark, path)
    )
    return write_and_read_back(
        contributions.dropna(subset="prediction"), f"{output}/contributions"
    )


def calibrate_scores(
    spark: SparkSession, reviews: str, curve: str, cutoff: date, score: str = "leverage"
) -> DataFrame:
    """Calibrate risk scores to default probabilities with isotonic regression.

    The fitted curve is saved to ``curve`` and applied to the test set. ``reviews`` is a Parquet
    table whose ``score`` column may be the output of any model.
    """
    train, test = split_reviews(read_table(spark, reviews), cutoff)
    IsotonicCurve.fit(_filter_valid_outcomes(train), score, "defaulted").save(
        spark, curve
    )
    scores = test.select(
        "review_id", "defaulted", finite_or_null(score).cast("double").alias("score")
    )
    return IsotonicCurve.load(spark, curve).transform(scores, "score")


def comparable_reviews(
    spark: SparkSession, reviews: str, cutoff: date, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest training-set neighbours of each review on or after ``cutoff``.

    Features are standardised and mean-imputed using training-set statistics.
    """
    train, test = split_reviews(_read_reviews(spark, reviews), cutoff)
    z_scores = [
        F.coalesce(scale.z_score(), F.lit(0.0)) for scale in fit_scales(train, FEATURES)
    ]
    columns = [F.col("review_id").alias("id"), F.array(*z_scores).alias("point")]
    nearest = materialize(
        find_nearest_neighbours(test.select(columns), train.select(columns), k)
    )
    grades = LookupTable(
        train.selectExpr("review_id AS neighbour", "grade"), ["neighbour"]
    )
    neighbours = grades.attach(nearest).select(
        "id", "place", "neighbour", "distance", "grade"
    )
    return neighbours.toDF(
        "review_id", "place", "neighbour_id", "distance", "neighbour_grade"
    )


def tune_spread_model(
    spark: SparkSession,
    reviews: str,
    model: str,
    validation_start: date,
    cutoff: date,
    depths: Sequence[int] = (2, 5),
    sizes: Sequence[int] = (10, 30),
    learning_rate: float = 0.2,
) -> DataFrame:
    """Grid-search the depth and number of boosted trees on a validation period.

    The best candidate is refitted on all reviews before ``cutoff`` and saved to ``model`` with its
    ``settings.json``. The test set is read only afterwards, to evaluate that model. The result has
    one row per candidate.
    """
    full_train, test = split_reviews(
        _filter_valid_spreads(_read_reviews(spark, reviews)), cutoff
    )
    train, validation = split_reviews(full_train, validation_start)
    training_set = _build_training_set(train, SPREAD_COLUMN)
    mean_spread = double_literal(train.agg(F.avg(SPREAD_COLUMN)).first()[0])
    n_valid, baseline_rmse = validation.agg(
        F.count("*"), rmse(SPREAD_COLUMN, mean_spread)
    ).first()

    # Order candidates so that ties are broken in favour of the simpler model.
    candidates = [
        Boosting(size, depth, learning_rate)
        for depth in sorted(depths)
        for size in sorted(sizes)
    ]
    valid_rmse, test_rmse = {}, {}
    if training_set.size and n_valid:
        valid_rmse = validation_errors(
            training_set, validation, SPREAD_COLUMN, candidates
        )
        best_params = min(candidates, key=valid_rmse.get)
        best_model = fit_boosted_regressor(
            _build_training_set(full_train, SPREAD_COLUMN), best_params
        )
        best_model.save(spark, model)
        filesystem.publish_json(spark, f"{model}/settings.json", asdict(best_params))
        test_rmse[best_params] = (
            best_model.transform(test).agg(rmse(SPREAD_COLUMN)).first()[0]
        )

    report = [
        (
            candidate.max_depth,
            candidate.n_trees,
            training_set.size,
            n_valid,
            baseline_rmse,
            valid_rmse.get(candidate),
            candidate in test_rmse,
            test_rmse.get(candidate),
        )
        for candidate in candidates
    ]
    return create_small_df(spark, report, TUNING_REPORT_SCHEMA)
