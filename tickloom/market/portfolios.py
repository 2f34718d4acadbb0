"""Long-only, fully invested minimum-variance portfolios for each industry.

With shrinkage, the covariance matrix is a diagonal ``own`` plus ``shared @ shared.T``, where
``shared`` has one column per date. The optimal weights are then proportional to
``max(0, 1 - shared @ dual) / own``, where the vector ``dual`` minimises a convex objective.
Newton's method finds it from sums over stocks, so the full covariance matrix is never built. Small
industries are solved in a single task; for larger ones, Spark aggregates the sums at each step.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.matrices import to_matrix
from tickloom.operators.lookup import LookupTable
from tickloom.session import materialize

MAX_TASK_SYMBOLS = 5_000
MIN_VOLATILITY = 1e-6
MAX_STEPS = 200
HOLDINGS_SCHEMA = "symbol string, industry string, holding double"


class _Stocks(NamedTuple):
    names: pa.RecordBatch
    shared: np.ndarray
    own: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, days: np.ndarray, shrinkage: float) -> "_Stocks":
        returns = to_matrix(batch["series"], days)
        dof = np.count_nonzero(~np.isnan(returns), axis=1, keepdims=True) - 1
        scaled = (
            np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))
            / dof**0.5
        )
        diagonal = shrinkage * (scaled**2).sum(axis=1)
        return cls(
            batch.select(["symbol", "industry"]),
            scaled * (1 - shrinkage) ** 0.5,
            diagonal,
        )

    def holdings(self, dual: np.ndarray) -> np.ndarray:
        return np.maximum(1 - self.shared @ dual, 0) / self.own

    def moments(self, dual: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix of the held stocks' rows, each augmented with a 1."""
        is_held = self.holdings(dual) > 0
        augmented = np.column_stack(
            [self.shared[is_held], np.ones(np.count_nonzero(is_held))]
        )
        return (augmented.T / self.own[is_held]) @ augmented

    def result(self, dual: np.ndarray) -> pa.RecordBatch:
        return self.names.append_column("holding", pa.array(self.holdings(dual)))


def _solve_damped_newton(
    compute_moments: Callable[[np.ndarray], np.ndarray], n_days: int
) -> np.ndarray:
    """Run Newton's method with step halving until the active set of held stocks stops changing."""

    def objective(dual: np.ndarray, moments: np.ndarray) -> float:
        augmented = np.append(dual, -1)
        return dual @ dual + augmented @ moments @ augmented

    dual = np.zeros(n_days)
    moments = compute_moments(dual)
    for _ in range(MAX_STEPS):
        trial = np.linalg.solve(moments[:-1, :-1] + np.eye(n_days), moments[:-1, -1])
        trial_moments = compute_moments(trial)
        if np.allclose(
            trial_moments.diagonal(), moments.diagonal(), rtol=1e-12, atol=0
        ):
            return trial
        while objective(trial, trial_moments) > objective(
            dual, moments
        ) and not np.allclose(trial, dual):
            trial = (dual + trial) / 2
            trial_moments = compute_moments(trial)
        dual, moments = trial, trial_moments
    raise RuntimeError(f"the weights did not settle in {MAX_STEPS} steps")


def _solve_distributed(
    stocks: DataFrame, days: np.ndarray, shrinkage: float
) -> DataFrame:
    def compute_moments(dual: np.ndarray) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.ravel(
                sum(_Stocks.of(b, days, shrinkage).moments(dual) for b in batches)
            )
            yield pa.record_batch(
                {"cell": np.arange(total.size), "sum": total.astype(float)}
            )

        cell_sums = (
            stocks.mapInArrow(sum_partition, "cell bigint, sum double")
            .groupBy("cell")
            .sum("sum")
        )
        return (
            cell_sums.toArrow().sort_by("cell")[1].to_numpy().reshape(len(days) + 1, -1)
        )

    solution = _solve_damped_newton(compute_moments, len(days))
    return stocks.mapInArrow(
        lambda batches: (
            _Stocks.of(b, days, shrinkage).result(solution) for b in batches
        ),
        HOLDINGS_SCHEMA,
    )


def minimum_variance_weights(
    returns: DataFrame,
    instruments: DataFrame,
    shrinkage: float = 0.1,
    min_days: int = 60,
    max_task_symbols: int = MAX_TASK_SYMBOLS,
) -> DataFrame:
    """Compute each stock's ``weight`` within its industry and the daily ``portfolio_volatility``.

    Stocks need a non-constant series of at least ``min_days`` returns. Covariances between stocks
    use overlapping dates only and are scaled by ``1 - shrinkage``, which makes the solution unique.
    """
    if not 0 < shrinkage <= 1:
        raise ValueError("shrinkage must be above 0 and at most 1")
    entry = F.struct(
        F.unix_date("trade_date").alias("key"), F.col("daily_return").alias("value")
    )
    is_eligible = (F.count("*") >= min_days) & (
        F.stddev_samp("daily_return") > MIN_VOLATILITY
    )
    series = returns.groupBy("symbol").agg(
        F.when(is_eligible, F.collect_list(entry)).alias("series")
    )
    stocks = materialize(
        series.join(instruments.select("symbol", "industry"), "symbol").dropna()
    )
    dates = stocks.select(F.explode("series.key")).distinct()
    days = np.sort(dates.toArrow()[0].to_numpy())
    industry_sizes = stocks.groupBy("industry").count()
    large_industries = [
        row.industry
        for row in industry_sizes.filter(F.col("count") > max_task_symbols).collect()
    ]

    def solve_in_task(group: pa.Table) -> pa.Table:
        group_stocks = _Stocks.of(
            group.combine_chunks().to_batches()[0], days, shrinkage
        )
        return pa.Table.from_batches(
            [group_stocks.result(_solve_damped_newton(group_stocks.moments, len(days)))]
        )

    industry = F.col("industry")
    small_industry_groups = stocks.filter(~industry.isin(large_industries)).groupBy(
        industry
    )
    holdings_dfs = [
        _solve_distributed(stocks.filter(industry == name), days, shrinkage)
        for name in large_industries
    ]
    holdings_dfs.append(
        small_industry_groups.applyInArrow(solve_in_task, HOLDINGS_SCHEMA)
    )
    holdings = materialize(reduce(DataFrame.union, holdings_dfs))
    totals = holdings.groupBy(industry).agg(F.sum("holding").alias("total"))
    # At the optimum, the portfolio variance is the reciprocal of the sum of the holdings.
    weight = F.col("holding") / F.col("total")
    volatility = F.col("total") ** -0.5
    with_totals = LookupTable(totals, ["industry"]).attach(holdings)
    return with_totals.select(
        "symbol",
        industry,
        weight.alias("weight"),
        volatility.alias("portfolio_volatility"),
    )
