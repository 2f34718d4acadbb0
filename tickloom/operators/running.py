"""Exact running aggregates over groups of any size.

A standard window sorts each group in one task. This module splits large groups into slices, runs
the window on each slice, and merges in the other slices' results from a small table of partial
aggregates. Ranks, quantiles, as-of joins and trailing sums are all built on this.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.operators.lookup import join_null_safe
from tickloom.operators.slicing import (
    SLICE_COLUMN,
    NO_SPLITS,
    SplitPoints,
    find_split_points,
)
from tickloom.session import materialize


class WindowFrame(Enum):
    """Range frame bounds relative to the current row. Peers are rows with equal sort keys."""

    BEFORE = (Window.unboundedPreceding, -1)  # requires a single integer sort column
    UP_TO = (Window.unboundedPreceding, Window.currentRow)
    PEERS = (Window.currentRow, Window.currentRow)
    FROM = (Window.currentRow, Window.unboundedFollowing)
    AFTER = (1, Window.unboundedFollowing)  # requires a single integer sort column
    WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)

    def __init__(self, start: int, end: int):
        self.start, self.end = start, end

    def window(self, by: Sequence[str], order: Sequence[ColumnOrName]) -> WindowSpec:
        """Build the Spark ``WindowSpec`` for this frame."""
        base_window = Window.partitionBy(*by)
        if self.start >= 0 and self.end > 0:
            # Spark recomputes a shrinking frame per row; reverse the sort to get an expanding one.
            reversed_window = base_window.orderBy(
                *[to_column(column).desc() for column in order]
            )
            return reversed_window.rangeBetween(Window.unboundedPreceding, -self.start)
        return base_window.orderBy(*order).rangeBetween(self.start, self.end)


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate of ``value`` over a window frame.

    ``aggregate`` must be able to re-aggregate its own results. ``combine`` merges the partial
    results of consecutive row ranges, passed in sort order, with null for an empty range.
    """

    value: Column
    frame: WindowFrame
    aggregate: Callable[[Column], Column]
    combine: Callable[[list[Column]], Column]


def running_sum(value: ColumnOrName, frame: WindowFrame) -> WindowMeasure:
    """Build a measure for the sum over the frame, which is zero if the frame has no values."""

    def sum_partials(partials: list[Column]) -> Column:
        return reduce(
            operator.add,
            [F.coalesce(partial_sum, F.lit(0)) for partial_sum in partials],
        )

    return WindowMeasure(to_column(value), frame, F.sum, sum_partials)


def count(frame: WindowFrame) -> WindowMeasure:
    """Build a measure for the number of rows in the frame."""
    return running_sum(F.lit(1), frame)


def running_max(value: ColumnOrName, frame: WindowFrame) -> WindowMeasure:
    """Build a measure for the maximum value in the frame."""
    return WindowMeasure(
        to_column(value), frame, F.max, lambda partials: reduce(F.greatest, partials)
    )


def minimum(value: ColumnOrName, frame: WindowFrame) -> WindowMeasure:
    """Build a measure for the minimum value in the frame."""
    return WindowMeasure(
        to_column(value), frame, F.min, lambda partials: reduce(F.least, partials)
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, WindowMeasure],
    split_points: SplitPoints | None = None,
) -> DataFrame:
    """Add one column per measure, computed over each group in ascending ``order``.

    Without ``split_points``, the input is materialised and scanned for large groups. To avoid
    that, pass the result of :func:`find_split_points` on a cheaper table, or ``NO_SPLITS`` if all
    groups are known to be small.
    """
    if split_points is None:
        df = materialize(df)
        split_points = find_split_points(df, by, order)
    if split_points is NO_SPLITS:
        window_cols = _build_window_columns(measures, by, order)
        return df.withColumns(
            {name: measures[name].combine([window_cols[name]]) for name in measures}
        )

    # Rows in an odd-numbered slice are all peers, so their results depend only on the slice totals.
    # They need not be co-located, so salt them by input partition to keep them distributed.
    salt = F.when(_is_peer_slice(), F.spark_partition_id())
    sliced_df = split_points.assign(df, by, order, "left").withColumn("_salt", salt)
    windowed_df = sliced_df.withColumns(
        _build_window_columns(measures, [*by, SLICE_COLUMN, "_salt"], order)
    )
    slice_totals_df = _aggregate_slices(df, by, order, measures, split_points)
    return join_null_safe(
        windowed_df, F.broadcast(slice_totals_df), [*by, SLICE_COLUMN]
    ).select(
        *df.columns,
        *[
            _combine_slice_results(name, measure).alias(name)
            for name, measure in measures.items()
        ],
    )


def _is_peer_slice() -> Column:
    return F.col(SLICE_COLUMN) % 2 == 1


def _build_window_columns(
    measures: Mapping[str, WindowMeasure],
    by: Sequence[str],
    order: Sequence[ColumnOrName],
) -> dict[str, Column]:
    return {
        name: measure.aggregate(measure.value).over(measure.frame.window(by, order))
        for name, measure in measures.items()
    }


def _aggregate_slices(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, WindowMeasure],
    split_points: SplitPoints,
) -> DataFrame:
    """Aggregate every measure over each slice, its preceding slices and its following slices."""
    has_value = reduce(
        operator.or_, [measure.value.isNotNull() for measure in measures.values()]
    )
    values_df = split_points.assign(df.filter(has_value), by, order, "inner").select(
        *by,
        SLICE_COLUMN,
        *[measure.value.alias(name) for name, measure in measures.items()],
    )
    slice_aggs, cross_slice_cols = [], {}
    for name, measure in measures.items():
        slice_aggs.append(measure.aggregate(F.col(name)).alias(f"_own_{name}"))
        merged = measure.aggregate(F.col(f"_own_{name}"))
        cross_slice_cols[f"_earlier_{name}"] = merged.over(
            WindowFrame.BEFORE.window(by, [SLICE_COLUMN])
        )
        cross_slice_cols[f"_later_{name}"] = merged.over(
            WindowFrame.AFTER.window(by, [SLICE_COLUMN])
        )
    all_slices_df = values_df.unionByName(
        split_points.slices(by), allowMissingColumns=True
    )
    return (
        all_slices_df.groupBy(*by, SLICE_COLUMN)
        .agg(*slice_aggs)
        .withColumns(cross_slice_cols)
    )


def _combine_slice_results(name: str, measure: WindowMeasure) -> Column:
    """Merge a row's within-slice result with the totals of the other slices in its frame."""
    frame = measure.frame
    peer_total = F.col(f"_own_{name}") if frame.start <= 0 <= frame.end else F.lit(None)
    partials = [F.when(_is_peer_slice(), peer_total).otherwise(F.col(name))]
    if frame.start < 0:
        partials.insert(0, F.col(f"_earlier_{name}"))
    if frame.end > 0:
        partials.append(F.col(f"_later_{name}"))
    return measure.combine(partials)
