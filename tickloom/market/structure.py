"""Market structure analysis: principal component factors and risk-based clustering."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.matrices import to_matrix
from tickloom.ml.clustering import k_means
from tickloom.ml.scaling import scale_features
from tickloom.session import materialize, create_small_df

# Squared singular values with their right singular vectors, largest first.
Decomposition = list[tuple[float, np.ndarray]]

# Caps the date-by-date Gramian matrix at 32 MB, which covers about eight years of trading days.
MAX_DENSE_DATES = 2_000
DENSE_ROWS_PER_BATCH = 256
SIGN_TIE_TOLERANCE = 1e-10


def _centred_series(returns: DataFrame) -> DataFrame:
    """Collect one ``series`` per symbol of mean-centred returns (``value``) by day (``key``)."""
    window = Window.partitionBy("symbol")
    value = F.col("daily_return")
    # Floating-point error in the mean of a constant series must not count as variance.
    has_variance = F.min(value).over(window) < F.max(value).over(window)
    centred = returns.select(
        "symbol",
        F.unix_date("trade_date").alias("key"),
        F.when(has_variance, value - F.avg(value).over(window))
        .otherwise(0.0)
        .alias("value"),
    )
    packed = centred.groupBy("symbol").agg(
        F.collect_list(F.struct("key", "value")).alias("series")
    )
    return packed.select("series")


def _decompose_gramian(series: DataFrame, days: np.ndarray, k: int) -> Decomposition:
    """Sum per-partition Gramian matrices in one pass and eigendecompose the sum on the driver."""

    def compute_partial_gramian(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gramian = np.zeros((len(days), len(days)))
        for batch in batches:
            values = np.nan_to_num(to_matrix(batch["series"], days))
            gramian += values.T @ values
        indices = np.flatnonzero(np.triu(gramian))
        yield pa.record_batch({"cell": indices, "product": gramian.flat[indices]})

    partials = series.mapInArrow(compute_partial_gramian, "cell bigint, product double")
    sums = partials.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    gramian = np.zeros((len(days), len(days)))
    gramian.flat[sums["cell"].to_numpy()] = sums["product"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gramian, UPLO="U")
    return list(zip(eigenvalues, eigenvectors.T))[::-1][:k]


def _decompose_lanczos(series: DataFrame, days: np.ndarray, k: int) -> Decomposition:
    """Compute a truncated SVD with MLlib's Lanczos solver, which supports any number of dates."""

    def to_dense_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), DENSE_ROWS_PER_BATCH):
                values = to_matrix(
                    batch["series"].slice(offset, DENSE_ROWS_PER_BATCH), days
                )
                yield pa.record_batch({"row": list(np.nan_to_num(values))})

    rows = series.mapInArrow(to_dense_rows, "row array<double>")
    vectors = MLUtils.convertVectorColumnsFromML(
        rows.select(array_to_vector("row").alias("row"))
    )
    svd = RowMatrix(materialize(vectors), numCols=len(days)).computeSVD(k)
    return list(zip(svd.s.toArray() ** 2, svd.V.toArray().T))


def principal_factors(returns: DataFrame, k: int = 3) -> DataFrame:
    """Compute the ``k`` daily factors that explain the most variance in stock returns.

    The factors are the leading right singular vectors of the symbol-by-date matrix of centred
    returns, signed so that the largest-magnitude ``loading`` is positive. The matrix stays
    distributed; the amount of data collected to the driver depends only on the number of dates.
    """
    series = materialize(_centred_series(returns))
    by_date = series.select(F.inline("series")).groupBy("key")
    sum_squares = dict(by_date.agg(F.sum(F.col("value") ** 2)).collect())
    days = np.array(sorted(sum_squares))
    total_sum_squares = sum(sum_squares.values())
    decompose = (
        _decompose_gramian if len(days) <= MAX_DENSE_DATES else _decompose_lanczos
    )
    eigenpairs = decompose(series, days, k) if total_sum_squares > 0 else []

    rows = []
    for component, (eigenvalue, loadings) in enumerate(eigenpairs, start=1):
        variance_ratio = float(eigenvalue / total_sum_squares)
        if variance_ratio <= len(days) * np.finfo(float).eps:
            break
        max_index = np.argmax(
            np.abs(loadings) >= np.abs(loadings).max() - SIGN_TIE_TOLERANCE
        )
        signed = loadings * np.sign(loadings[max_index])
        rows += [
            (component, *entry, variance_ratio)
            for entry in zip(days.tolist(), signed.tolist())
        ]
    schema = "component int, trade_date int, loading double, explained_share double"
    factors = create_small_df(returns.sparkSession, rows, schema)
    return factors.withColumn("trade_date", F.date_from_unix_date("trade_date"))


def cluster_by_risk(returns: DataFrame, k: int = 5, min_days: int = 60) -> DataFrame:
    """Group stocks into ``k`` clusters by mean return and volatility.

    Stocks with fewer than ``min_days`` returns are excluded. Both features are standardised across
    stocks first, and each ``cluster`` is labelled with its minimum symbol.
    """
    features = ["return_z", "volatility_z"]
    profiles = materialize(
        returns.groupBy("symbol")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("daily_return").alias("return_z"),
            F.stddev_samp("daily_return").alias("volatility_z"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("n_days")
    )
    return k_means(
        scale_features(profiles, profiles, features, "z_score"), "symbol", features, k
    )
