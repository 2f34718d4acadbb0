"""Cross-sectional factor model: one least-squares regression of next-day returns per date.

With one intercept per sector, the slopes follow from within-sector covariances. These are plain
aggregates, so no task needs to hold all stocks for a date. Only one small matrix per date is
collected to the driver.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.functions.numeric import relative_change, finite_or_null, has_variation
from tickloom.market.fundamentals import with_valuation
from tickloom.market.indexes import with_sector
from tickloom.market.prices import DAILY_KEYS, history_window
from tickloom.operators.lookup import LookupTable
from tickloom.session import materialize, create_small_df

FACTORS = ("size", "value", "momentum")
VARIABLES = (*FACTORS, "outcome")
CROSS_SECTION_KEYS = ("trade_date", "sector")
# Exposures are numerically collinear if their correlation matrix has an eigenvalue below this.
MIN_EIGENVALUE = 1e-13
FIT_SCHEMA = "trade_date date, n_symbols bigint, slopes array<double>, error_scales array<double>"


class FactorModel(NamedTuple):
    """Fit results: samples with their ``residual``, factor returns and per-sector ``intercept``."""

    residuals: DataFrame
    factor_returns: DataFrame
    sector_returns: DataFrame


def build_factor_samples(
    prices: DataFrame, reports: DataFrame, instruments: DataFrame, lookback: int = 20
) -> DataFrame:
    """Build a sample for each stock and date with all ``FACTORS`` and a next-trading-day return."""
    trades_next_day = (
        F.lead("day_number").over(history_window()) == F.col("day_number") + 1
    )
    variable_exprs = {
        "size": F.log("market_cap"),
        "value": F.col("book_to_price"),
        "momentum": relative_change(
            "price", F.lag("price", lookback).over(history_window())
        ),
        "outcome": F.when(
            trades_next_day,
            relative_change(F.lead("price").over(history_window()), "price"),
        ),
    }
    exposures = with_valuation(prices, reports).withColumns(variable_exprs)
    complete_samples = exposures.select(
        *DAILY_KEYS, *[finite_or_null(name).alias(name) for name in VARIABLES]
    ).dropna()
    return with_sector(complete_samples, instruments)


def fit_factor_model(samples: DataFrame) -> FactorModel:
    """Fit one regression per date.

    Results are null for dates with no unique solution or no residual degrees of freedom.
    """
    samples = materialize(samples)
    pairs = {f"{a}_{b}": (a, b) for a, b in combinations_with_replacement(VARIABLES, 2)}
    sector_stats = materialize(
        samples.groupBy(*CROSS_SECTION_KEYS).agg(
            F.count("*").alias("n"),
            *[F.avg(name).alias(name) for name in VARIABLES],
            *[_comoment(*pair).alias(name) for name, pair in pairs.items()],
        )
    )
    daily_totals = sector_stats.groupBy("trade_date").agg(
        F.sum("n"), F.count("*"), *map(F.sum, pairs)
    )
    fits = F.broadcast(
        create_small_df(
            samples.sparkSession,
            list(map(_solve_normal_equations, daily_totals.collect())),
            FIT_SCHEMA,
        )
    )

    explained = sum(F.col("slopes")[i] * F.col(name) for i, name in enumerate(FACTORS))
    unexplained = F.col("outcome") - explained
    sector_fits = sector_stats.join(fits, "trade_date").select(
        *CROSS_SECTION_KEYS, "slopes", unexplained.alias("intercept")
    )
    residual = (unexplained - F.col("intercept")).alias("residual")
    residuals = (
        LookupTable(sector_fits, CROSS_SECTION_KEYS)
        .attach(samples)
        .select(*samples.columns, residual)
    )
    daily_rss = residuals.groupBy("trade_date").agg(
        F.sum(F.col("residual") ** 2).alias("squares")
    )
    factor_structs = [
        F.struct(
            F.lit(name).alias("factor"),
            "n_symbols",
            F.col("slopes")[i].alias("factor_return"),
            F.sqrt(F.col("squares") * F.col("error_scales")[i]).alias("standard_error"),
        )
        for i, name in enumerate(FACTORS)
    ]
    factor_returns = daily_rss.join(fits, "trade_date").select(
        "trade_date", F.inline(F.array(*factor_structs))
    )
    return FactorModel(residuals, factor_returns, sector_fits.drop("slopes"))


def _comoment(a: str, b: str) -> Column:
    return F.when(
        has_variation(a) & has_variation(b), F.covar_pop(a, b) * F.count("*")
    ).otherwise(0.0)


def _solve_normal_equations(totals: Row) -> tuple:
    """Solve for one date's slopes and their variances per unit of residual sum of squares."""
    trade_date, n_symbols, n_sectors, *upper_triangle = totals
    moments = np.zeros((len(VARIABLES), len(VARIABLES)))
    moments[np.triu_indices_from(moments)] = moments.T[
        np.triu_indices_from(moments)
    ] = upper_triangle
    scales = np.sqrt(moments.diagonal()[:-1])
    residual_dof = n_symbols - n_sectors - len(FACTORS)
    if residual_dof > 0 and scales.all() and np.isfinite(moments).all():
        correlations = moments[:-1, :-1] / np.outer(scales, scales)
        if np.linalg.eigvalsh(correlations)[0] > MIN_EIGENVALUE:
            inverse = np.linalg.inv(correlations) / np.outer(scales, scales)
            slopes = inverse @ moments[:-1, -1]
            error_scales = inverse.diagonal() / residual_dof
            return trade_date, n_symbols, slopes.tolist(), error_scales.tolist()
    return trade_date, n_symbols, None, None
