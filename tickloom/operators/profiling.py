"""Column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tickloom.functions.columns import double_literal
from tickloom.functions.numeric import sample_stddev, finite_or_null
from tickloom.operators.quantiles import SKETCH_ACCURACY, exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_STATS = ("min_value", "max_value", "mean", "stddev")
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def profile(
    df: DataFrame,
    columns: Sequence[str],
    exact: bool = True,
    identifiers: Sequence[str] = (),
) -> DataFrame:
    """Return row, missing and distinct counts and summary statistics per ``column_name``.

    Null, NaN and infinite values count as missing and are excluded from the other statistics.
    Min, max, mean, sample standard deviation and quartiles are null for non-numeric columns and
    ``identifiers``. With ``exact=False``, distinct counts and quartiles are estimated from
    sketches in a single scan.
    """
    numeric_cols = [
        name
        for name in columns
        if isinstance(df.schema[name].dataType, NumericType) and name not in identifiers
    ]
    values_df = df.select(*columns).withColumns(
        {name: finite_or_null(name) for name in numeric_cols}
    )
    summaries = [
        _column_summary(name, name in numeric_cols, with_sketches=not exact)
        for name in columns
    ]
    profile_df = values_df.agg(F.array(*summaries).alias("columns")).select(
        F.inline("columns")
    )
    if exact:
        profile_df = profile_df.join(
            _compute_exact_stats(values_df, numeric_cols), "column_name", "left"
        )
    return profile_df.select(
        "column_name",
        "n_rows",
        "n_missing",
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        *SUMMARY_STATS,
        *QUARTILES,
    )


def _column_summary(name: str, is_numeric: bool, with_sketches: bool) -> Column:
    """Build a struct of aggregates for the column statistics computable in a single pass."""
    numeric_value = F.col(name).cast("double")
    counts = {"n_rows": F.count("*"), "n_missing": F.count("*") - F.count(name)}
    distribution = {
        "min_value": F.min(numeric_value),
        "max_value": F.max(numeric_value),
        "mean": F.avg(numeric_value),
        "stddev": F.when(F.count(name) > 1, sample_stddev(numeric_value)),
    }
    if with_sketches:
        hashed = F.when(F.isnotnull(name), F.xxhash64(name))
        counts["n_distinct"] = F.hll_sketch_estimate(
            F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
        )
        approx_quartiles = F.percentile_approx(
            numeric_value, list(QUARTILES.values()), SKETCH_ACCURACY
        )
        distribution |= {
            quartile: approx_quartiles[i] for i, quartile in enumerate(QUARTILES)
        }
    if not is_numeric:
        distribution = dict.fromkeys(distribution, double_literal(None))
    stats = {"column_name": F.lit(name)} | counts | distribution
    return F.struct(*[expr.alias(stat_name) for stat_name, expr in stats.items()])


def _compute_exact_stats(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Unpivot ``df`` to compute exact distinct counts and quartiles for all columns at once."""

    def to_value_struct(name: str) -> Column:
        numeric_value = (
            F.col(name).cast("double") if name in numeric_cols else double_literal(None)
        )
        # Large integers and decimals can lose precision as doubles, so compare them as strings.
        is_floating = df.schema[name].dataType.typeName() in ("float", "double")
        string_value = (
            (F.lit(None) if is_floating else F.col(name)).cast("string").alias("text")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            numeric_value.alias("number"),
            string_value,
        )

    unpivoted_df = df.select(F.inline(F.array(*map(to_value_struct, df.columns))))
    distinct_df = unpivoted_df.dropna(how="all", subset=["number", "text"]).distinct()
    counts_df = distinct_df.groupBy("column_name").agg(F.count("*").alias("n_distinct"))
    quartiles_df = exact_quantiles(unpivoted_df, "number", QUARTILES, ["column_name"])
    return counts_df.join(quartiles_df, "column_name", "left")
