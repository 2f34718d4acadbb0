"""NumPy helpers for tasks that process a batch of series as one matrix."""

import numpy as np
import pyarrow as pa

# Below this ratio of centred to raw sum of squares, catastrophic cancellation loses too much precision.
CANCELLATION_LIMIT = 1e-5


def to_matrix(series: pa.ListArray, keys: np.ndarray | None = None) -> np.ndarray:
    """Pivot lists of ``(key, value)`` structs into a matrix with one row per list.

    Columns follow the sorted ``keys`` (default: all distinct keys). Missing entries are NaN.
    """
    entries = series.flatten()
    entry_keys = entries.field("key").to_numpy()
    keys = np.unique(entry_keys) if keys is None else keys
    matrix = np.full((len(series), len(keys)), np.nan)
    row_indices = np.repeat(np.arange(len(series)), series.value_lengths().to_numpy())
    matrix[row_indices, np.searchsorted(keys, entry_keys)] = entries.field(
        "value"
    ).to_numpy()
    return matrix


def masked_correlations(
    left: np.ndarray, right: np.ndarray, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise-complete counts and Pearson's r between rows of ``left`` and ``right``.

    r is NaN with fewer than ``min_shared`` shared observations, or if either row is constant on them.
    """
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    mask_x = 1.0 - np.isnan(left)
    mask_y = 1.0 - np.isnan(right).T
    n_shared = mask_x @ mask_y
    sum_x, sum_y = x @ mask_y, mask_x @ y
    sum_sq_x = (x * x) @ mask_y
    sum_sq_y = mask_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / n_shared
        sum_sq_dev_y = sum_sq_y - sum_y**2 / n_shared
        r = (x @ y - sum_x * sum_y / n_shared) / np.sqrt(sum_sq_dev_x * sum_sq_dev_y)
        is_unstable = (
            np.minimum(sum_sq_dev_x / sum_sq_x, sum_sq_dev_y / sum_sq_y)
            < CANCELLATION_LIMIT
        )
    is_candidate = (n_shared >= min_shared) & (sum_sq_x > 0) & (sum_sq_y > 0)
    for i, j in zip(*np.nonzero(is_candidate & is_unstable)):
        r[i, j] = _direct_correlation(left[i], right[j])
    return n_shared.astype(np.int64), np.where(is_candidate, np.clip(r, -1, 1), np.nan)


def _direct_correlation(x: np.ndarray, y: np.ndarray) -> float:
    valid_mask = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[valid_mask], y[valid_mask]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan
