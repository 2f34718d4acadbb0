"""As-of join: match each row to the latest row of another table at or before its timestamp."""

import operator
from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import interval
from tickloom.operators.running import (
    WindowFrame,
    WindowMeasure,
    with_running_aggregates,
)
from tickloom.operators.slicing import SplitPoints


def _latest_non_null(row: Column, order: Sequence[str]) -> Column:
    sort_key = F.struct(*[row[name] for name in order])
    return F.max_by(row, F.when(row.isNotNull(), sort_key))


def _pack_match_candidates(
    df: DataFrame,
    right_cols: Sequence[str],
    by: Sequence[str],
    on: str,
    tiebreak: Sequence[str],
) -> DataFrame:
    """Pack ``right_cols`` into an ``_offer`` struct, which is null if all of them are null.

    The struct sorts by timestamp and tiebreak, so its maximum is the latest candidate and the
    sort does not need a second copy of those columns.
    """
    is_candidate = reduce(operator.or_, map(F.isnotnull, right_cols))
    has_join_keys = reduce(operator.and_, map(F.isnotnull, [*by, on]))
    candidate = F.when(
        is_candidate, F.struct(*dict.fromkeys([on, *tiebreak, *right_cols]))
    )
    return (
        df.filter(has_join_keys | ~is_candidate)
        .withColumn("_offer", candidate)
        .drop(*right_cols)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame | Sequence[str],
    by: Sequence[str],
    on: str,
    tiebreak: Sequence[str] = (),
    tolerance: timedelta | None = None,
    matched_on: str | None = None,
    cuts: SplitPoints | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Timestamp ties are resolved by the highest ``tiebreak``. The right columns are null if there
    is no match, if the match is more than ``tolerance`` older, or if the join key or timestamp is
    null. ``matched_on`` names an optional output column for the matched timestamp.

    Both tables are sorted together and the latest right row is forward-filled, which costs one
    sort instead of a pairwise comparison. For ``cuts``, see :func:`with_running_aggregates`.

    If one table contains both sides, avoid scanning it twice by passing it as ``left`` and the
    names of the right columns, which must be sortable, as ``right``. Rows with a non-null value
    in any of those columns are treated as right rows.
    """
    if isinstance(right, DataFrame):
        right_cols = [name for name in right.columns if name not in (*by, on)]
        if duplicate_cols := sorted(set(right_cols) & set(left.columns)):
            raise ValueError(f"both tables have the columns {duplicate_cols}")
        candidate = F.struct(on, *right_cols).alias("_offer")
        candidates_df = right.dropna(subset=[*by, on]).select(*by, on, candidate)
        combined_df = left.unionByName(candidates_df, allowMissingColumns=True)
        latest_agg = partial(_latest_non_null, order=[on, *tiebreak])
    else:
        right_cols = list(right)
        combined_df = _pack_match_candidates(left, right_cols, by, on, tiebreak)
        latest_agg = F.max
    forward_fill = WindowMeasure(
        F.col("_offer"),
        WindowFrame.UP_TO,
        latest_agg,
        lambda partials: F.coalesce(*partials[::-1]),
    )
    joined_df = with_running_aggregates(
        combined_df, by, [on], {"_match": forward_fill}, cuts
    ).filter(F.isnull("_offer"))

    match = F.col("_match")
    if tolerance is not None:
        match = F.when(F.col(on) - match[on] <= interval(tolerance), match)
    source_fields = ({matched_on: on} if matched_on else {}) | {
        name: name for name in right_cols
    }
    left_cols = [name for name in left.columns if name not in right_cols]
    return joined_df.withColumn("_match", match).select(
        *left_cols,
        *[F.col("_match")[field].alias(name) for name, field in source_fields.items()],
    )
