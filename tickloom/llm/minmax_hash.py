"""Word shingling, min-max hash signatures and exact Jaccard similarity for batches of texts.

Min-max hashing (Ji et al., ICDM 2013) keeps both the minimum and the maximum of a set under each
permutation. Each collides between two sets with probability equal to their Jaccard similarity, so
a signature needs half as many permutations as MinHash and its estimate has slightly lower variance.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.words import (
    Words,
    combine,
    mix64,
    counts_to_offsets,
    concat_ranges,
    encode_tuples,
)

PERMUTATIONS_PER_BAND = 3
SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``min_percent``.

    ``miss_rate`` is the approximate probability that a pair at the threshold shares no LSH band.
    More similar pairs are missed far less often. Matching is case-insensitive for ASCII letters.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** (2 * PERMUTATIONS_PER_BAND)
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )


def _shingle_parts(
    words: Words, values: np.ndarray, width: int
) -> tuple[list, np.ndarray]:
    """Return one array of word values per shingle position, and the shingle offsets of each text.

    A text with at least one but fewer than ``width`` words produces a single zero-padded shingle.
    """
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    padded = np.insert(values, np.repeat(words.bounds[1:], width - 1), 0)
    starts = concat_ranges(
        words.bounds[:-1] + (width - 1) * np.arange(len(counts)), counts
    )
    return [padded[shift:][starts] for shift in range(width)], counts_to_offsets(counts)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated 64-bit shingle hashes, and the per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    parts, offsets = _shingle_parts(words, words.hashes(), width)
    hashes = reduce(combine, parts)
    offset_list = offsets.tolist()
    for start, stop in zip(offset_list, offset_list[1:]):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return hashes[unique_idx], np.searchsorted(unique_idx, offsets)


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute the minimum and maximum hash per set and permutation. Empty sets get zeros."""
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    starts = offsets[nonempty_idx]
    values = hashes.astype(np.uint32)
    coefficients = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).view(
        np.uint32
    )
    signatures = np.zeros((n_permutations, 2, len(offsets) - 1), np.uint32)
    permuted = values.copy()
    for min_max, (factor, shift) in zip(
        signatures, coefficients.reshape(-1, 2), strict=True
    ):
        np.multiply(values, factor | 1, out=permuted)
        permuted += shift
        min_max[0, nonempty_idx] = np.minimum.reduceat(permuted, starts)
        min_max[1, nonempty_idx] = np.maximum.reduceat(permuted, starts)
    return signatures.transpose(2, 0, 1)


def compute_band_keys(
    hashes: np.ndarray, offsets: np.ndarray, n_bands: int
) -> np.ndarray:
    """Compute an LSH bucket key per set and band by hashing the band's index, minima and maxima."""
    signatures = compute_signatures(hashes, offsets, n_bands * PERMUTATIONS_PER_BAND)
    packed_pairs = np.ascontiguousarray(signatures).view(np.uint64)
    bands = packed_pairs.reshape(-1, n_bands, PERMUTATIONS_PER_BAND).transpose(2, 0, 1)
    return reduce(combine, bands, np.arange(n_bands, dtype=np.uint64)).view(np.int64)


def compute_exact_adjacency(texts: pa.Array, config: SimilarityConfig) -> np.ndarray:
    """Build the near-duplicate adjacency matrix of a bounded batch, comparing words, not hashes."""
    words = Words.of(pc.ascii_lower(texts))
    n_texts = len(texts)
    parts, offsets = _shingle_parts(
        words, words.numbered()[0] + 1, config.shingle_words
    )
    pair_keys = np.sort(
        encode_tuples([*parts, np.repeat(np.arange(n_texts), np.diff(offsets))])
    )
    shingle_ids, text_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], n_texts
    )
    set_sizes = np.bincount(text_ids, minlength=n_texts)

    # Only shingles that occur in multiple texts can contribute to an intersection.
    is_boundary = np.diff(shingle_ids, prepend=-1, append=-1) != 0
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1
    text_ids = text_ids[is_shared]
    intersection = np.zeros((n_texts, n_texts), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, SHINGLES_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + SHINGLES_PER_BATCH]))
        incidence = np.zeros((n_texts, columns[batch][-1] - start + 1), np.float32)
        incidence[text_ids[batch], columns[batch] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, set_sizes)
    union = np.maximum(set_sizes[:, None] + set_sizes - intersection, 1)
    return 100 * intersection >= config.min_percent * union
