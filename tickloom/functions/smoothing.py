"""Exponential smoothing, implemented as a UDF because window frames cannot express it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName


def exponential_moving_average(series: ColumnOrName, alpha: float) -> Column:
    """Return the exponential moving average of an array of doubles, as an array of equal length.

    The average is seeded with the first value, and ``alpha`` is the smoothing factor.
    """

    @F.arrow_udf("array<double>")
    def exponential_average(arrays: pa.Array) -> pa.Array:
        values = arrays.flatten().to_numpy(zero_copy_only=False, writable=True)
        lengths = arrays.value_lengths().fill_null(0).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        # Vectorise across all series in the batch, updating one position per iteration.
        for position in range(1, lengths.max(initial=0)):
            indices = offsets[:-1][lengths > position] + position
            previous_ema = values[indices - 1]
            values[indices] = previous_ema + (values[indices] - previous_ema) * alpha
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    return exponential_average(series)
