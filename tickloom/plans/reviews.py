"""Queries that profile, clean and preprocess the labelled credit reviews table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numeric import finite_or_null
from tickloom.jobs import credit
from tickloom.ml import diagnostics, metrics
from tickloom.ml.encoding import encode
from tickloom.ml.scaling import fit_scales
from tickloom.ml.scoring import logistic_model, score
from tickloom.operators.cleaning import impute
from tickloom.operators.profiling import profile
from tickloom.operators.summaries import correlations, summarize
from tickloom.plans import TRAIN_TEST_CUTOFF
from tickloom.session import new_scratch_path
from tickloom.sources.catalog import load, table_path

NUMERIC_COLUMNS = (*credit.FEATURES, "par_value", "spread_bp")
# Scorecard weights: default log-odds per day overdue in each of the last six months, oldest first.
ARREARS_WEIGHTS = (0.01, 0.02, 0.03, 0.05, 0.08, 0.13)
ARREARS_INTERCEPT = -3.0


def _load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "credit_reviews").withColumn(
        "review_year", F.year("reviewed_on")
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the reviews' string and numeric columns."""
    columns = ["symbol", "sector", "auditor", "grade", *NUMERIC_COLUMNS]
    return profile(_load_reviews(spark, data_dir), columns)


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns."""
    return correlations(_load_reviews(spark, data_dir), NUMERIC_COLUMNS)


def review_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, default rates and spreads over a cube of year, sector and grade."""
    dimensions = ["review_year", "sector", "grade"]
    # Pre-aggregate by issuer, because the cube expands each row into eight grouping sets.
    grouped_reviews = _load_reviews(spark, data_dir).groupBy(*dimensions, "symbol")
    issuer_totals = grouped_reviews.agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("defaulted") == 1).alias("defaults"),
        F.count_if(F.col("defaulted").isin(0, 1)).alias("outcomes"),
        F.sum(finite_or_null("spread_bp")).alias("spread_sum"),
        F.count(finite_or_null("spread_bp")).alias("spreads"),
    )
    measures = {
        "n_reviews": F.sum("reviews"),
        "n_symbols": F.count_distinct("symbol"),
        "default_rate": F.try_divide(F.sum("defaults"), F.sum("outcomes")),
        "mean_spread": F.try_divide(F.sum("spread_sum"), F.sum("spreads")),
    }
    return summarize(issuer_totals, dimensions, measures, totals="cube")


def impute_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing leverage with the sector mean and missing liquidity with the sector median."""
    ratios = _load_reviews(spark, data_dir).select(
        "review_id", "sector", "leverage", "liquidity"
    )
    leverage_imputed = impute(ratios, ["leverage"], "mean", by=["sector"])
    return impute(leverage_imputed, ["liquidity"], "median", by=["sector"])


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply z-score and min-max scaling fitted on the training set, one row per review feature."""
    reviews = _load_reviews(spark, data_dir)
    train, _ = credit.split_reviews(reviews, TRAIN_TEST_CUTOFF)
    scaled_features = [
        F.struct(
            F.lit(scaler.name).alias("feature"),
            scaler.z_score().alias("z_score"),
            scaler.min_max().alias("min_max"),
        )
        for scaler in fit_scales(train, [*credit.FEATURES, "par_value"])
    ]
    return reviews.select("review_id", F.inline(F.array(*scaled_features)))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review's sector, auditor and symbol as indices fitted on the training set."""
    reviews = _load_reviews(spark, data_dir)
    columns = ["sector", "auditor", "symbol"]
    train, _ = credit.split_reviews(reviews, TRAIN_TEST_CUTOFF)
    encoded = encode(reviews, train, columns)
    return encoded.select("review_id", *[f"{name}_index" for name in columns])


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a training set of imputed, winsorised and scaled features."""
    reviews_path = table_path(data_dir, "credit_reviews")
    return credit.prepare_training_set(
        spark, reviews_path, new_scratch_path(spark, "training-set"), TRAIN_TEST_CUTOFF
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test sets."""
    train, test = credit.split_reviews(
        _load_reviews(spark, data_dir), TRAIN_TEST_CUTOFF
    )
    return diagnostics.feature_drift(train, test, credit.FEATURES)


def score_with_given_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's probability of default using the arrears scorecard."""
    scorecard = logistic_model(ARREARS_WEIGHTS, ARREARS_INTERCEPT)
    scored = score(
        _load_reviews(spark, data_dir), scorecard, "arrears", len(ARREARS_WEIGHTS)
    )
    return scored.select("review_id", "symbol", "prediction")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per grade, using the prior grade as the prediction."""
    reviews = _load_reviews(spark, data_dir)
    return metrics.classification_metrics(
        reviews, label="grade", prediction="prior_grade"
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly AUC and KS statistics for leverage as the sole predictor of default."""
    reviews = _load_reviews(spark, data_dir)
    return metrics.ranking_metrics(reviews, "leverage", "defaulted", by=["review_year"])
