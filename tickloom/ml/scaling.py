"""Scaling and preprocessing of numeric features using training set statistics."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import double_literal
from tickloom.functions.numeric import sample_stddev, finite_or_null, rescale
from tickloom.operators.quantiles import quantiles

SCALING_QUANTILES = {"lower": 0.01, "median": 0.5, "upper": 0.99}


@dataclass(frozen=True)
class ColumnScale:
    """Scaling statistics computed from a column's finite training values.

    If there were no finite values, ``mean`` is None and all scaled values are null. Missing inputs
    also scale to null, and a constant column scales to 0.
    """

    name: str
    mean: float | None
    stddev: float
    minimum: float | None
    extent: float | None

    def z_score(self) -> Column:
        """Standardise the column using the training mean and sample standard deviation."""
        return rescale(
            finite_or_null(self.name),
            double_literal(self.mean),
            double_literal(self.stddev),
        )

    def min_max(self) -> Column:
        """Scale the column so that the training range maps to [0, 1]."""
        return rescale(
            finite_or_null(self.name),
            double_literal(self.minimum),
            double_literal(self.extent),
        )


def fit_scales(train: DataFrame, columns: Sequence[str]) -> list[ColumnScale]:
    """Compute scaling statistics for ``columns`` in one pass."""
    values = train.select(
        *[finite_or_null(name).cast("double").alias(name) for name in columns]
    )
    statistics = values.agg(
        *[
            F.array(
                F.avg(name), sample_stddev(name), F.min(name), F.max(name) - F.min(name)
            )
            for name in columns
        ]
    ).first()
    return [
        ColumnScale(name, *column_stats)
        for name, column_stats in zip(columns, statistics)
    ]


def scale_features(
    df: DataFrame,
    train: DataFrame,
    columns: Sequence[str],
    method: Literal["z_score", "min_max"],
) -> DataFrame:
    """Replace ``columns`` of ``df`` with values scaled using statistics from ``train``."""
    methods = {"z_score": ColumnScale.z_score, "min_max": ColumnScale.min_max}
    if method not in methods:
        raise ValueError(f"method must be one of {list(methods)}, not {method!r}")
    scales = fit_scales(train, columns)
    return df.withColumns({scale.name: methods[method](scale) for scale in scales})


def unpivot_features(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value`` rows, keeping ``id_cols``."""
    values = df.select(*id_cols, *[F.col(name).cast("double") for name in columns])
    return values.unpivot(list(id_cols), list(columns), "feature", "value")


@dataclass(frozen=True)
class FeatureTransform:
    """Parameters for imputing, clipping and standardising one feature."""

    feature: str
    lower: float | None = None
    median: float | None = None
    upper: float | None = None
    mean: float | None = None
    stddev: float = 0.0

    def repaired(self) -> Column:
        """Impute missing values with the median and clip to ``[lower, upper]``."""
        imputed = F.coalesce(finite_or_null(self.feature), double_literal(self.median))
        return F.least(
            F.greatest(imputed, double_literal(self.lower)), double_literal(self.upper)
        )

    def prepared(self) -> Column:
        """Return the z-score of the imputed, clipped value, or 0 if training variance was zero."""
        return (
            (self.repaired() - self.mean) / self.stddev
            if self.stddev > 0
            else F.lit(0.0)
        )


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Imputes, clips and standardises raw features into an array of finite values."""

    rules: tuple[FeatureTransform, ...]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str], exact: bool = True) -> Self:
        """Fit the feature transforms on ``train``, using exact or approximate quantiles."""
        bounds = quantiles(
            unpivot_features(train, features),
            "value",
            SCALING_QUANTILES,
            ["feature"],
            exact,
        )
        rules_by_feature = {
            row["feature"]: FeatureTransform(**row.asDict()) for row in bounds.collect()
        }
        rules = [
            rules_by_feature.get(name, FeatureTransform(name)) for name in features
        ]
        cleaned = train.select(*[rule.repaired().alias(rule.feature) for rule in rules])
        return cls(
            tuple(
                replace(rule, mean=scale.mean, stddev=scale.stddev)
                for rule, scale in zip(rules, fit_scales(cleaned, features))
            )
        )

    @classmethod
    def from_records(cls, records: Sequence[dict]) -> Self:
        """Build a preprocessor from the output of :meth:`to_records`."""
        return cls(tuple(FeatureTransform(**record) for record in records))

    def to_records(self) -> list[dict]:
        """Serialise the feature transforms to plain dictionaries."""
        return [asdict(rule) for rule in self.rules]

    @property
    def features(self) -> list[str]:
        """The input column names, in order."""
        return [rule.feature for rule in self.rules]

    def array(self) -> Column:
        """Return the preprocessed features as an array column."""
        return F.array(*[rule.prepared() for rule in self.rules])
