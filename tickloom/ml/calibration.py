"""Probability calibration of arbitrary scores using isotonic regression."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import double_literal
from tickloom.functions.numeric import finite_or_null, is_finite
from tickloom.sources import filesystem

SCORE, FITTED = "_score", "_fitted"


def _clean_score(score_col: str) -> Column:
    # Adding zero normalises -0.0 to 0.0; MLlib would treat them as distinct values.
    return finite_or_null(score_col).cast("double") + 0.0


@dataclass(frozen=True)
class IsotonicCurve:
    """An isotonic regression of labels on scores. ``model`` is None if no rows were valid.

    Predictions are linearly interpolated between training scores and constant outside their range.
    """

    model: IsotonicRegressionModel | None

    @classmethod
    def fit(cls, train: DataFrame, score_col: str, label_col: str) -> Self:
        """Fit on rows with a finite score and a non-null label, aggregating tied scores first."""
        valid_rows = train.filter(is_finite(score_col) & F.isnotnull(label_col))
        points = valid_rows.groupBy(_clean_score(score_col).alias(SCORE)).agg(
            F.avg(label_col).alias("label"), F.count("*").alias("weight")
        )
        estimator = IsotonicRegression(
            featuresCol=SCORE, weightCol="weight", predictionCol=FITTED
        )
        return cls(None if valid_rows.isEmpty() else estimator.fit(points))

    def transform(self, df: DataFrame, score_col: str) -> DataFrame:
        """Add ``probability``, which is null if the score is not finite or no model was fitted."""
        if self.model is None:
            return df.withColumn("probability", double_literal(None))
        fitted = self.model.transform(
            df.withColumn(SCORE, F.coalesce(_clean_score(score_col), F.lit(0.0)))
        )
        probability = F.when(is_finite(score_col), F.col(FITTED))
        return fitted.withColumn("probability", probability).drop(SCORE, FITTED)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the curve to ``path``, which must not already contain one."""
        if self.model is not None:
            self.model.write().session(spark).save(f"{path}/points")
        filesystem.publish_json(
            spark, f"{path}/curve.json", {"is_fitted": self.model is not None}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a curve written by :meth:`save`."""
        is_fitted = filesystem.read_json(spark, f"{path}/curve.json")["is_fitted"]
        return cls(
            IsotonicRegressionModel.load(f"{path}/points") if is_fitted else None
        )
