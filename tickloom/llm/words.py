"""Vectorized tokenization of text batches into NumPy arrays, with no Python object per word.

Words are delimited by ASCII whitespace: the space character and codes 9 to 13.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Longer words are hashed individually rather than in vectorized eight-byte chunks.
LONG_WORD_BYTES = 64
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(first * 0x9E3779B97F4A7C15 + second)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def span_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def encode_tuples(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row of non-negative ``columns`` as a collision-free composite integer key."""
    codes = columns[0].astype(np.int64)
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * base >= 2**63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * base + column
    return codes


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of :func:`to_raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary_groups(
    values: pa.Array, indices: np.ndarray | pa.Array, group_offsets: np.ndarray
) -> pa.Array:
    """Take ``values`` at ``indices`` and concatenate each group delimited by ``group_offsets``."""
    data, offsets = to_raw_bytes(values.take(indices))
    return from_raw_bytes(data, offsets[group_offsets])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    lowercase = data | 32
    return (lowercase >= ord("a")) & (lowercase <= ord("z"))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at byte offset ``offsets[t]`` and word index ``bounds[t]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = to_raw_bytes(texts)
        word_mask = np.concatenate([[False], ~is_space(data), [False]])
        prev_in_word = word_mask[:-1]
        in_word = word_mask[1:]
        is_boundary = prev_in_word != in_word
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the batch's distinct words."""
        words = from_raw_bytes(
            self.data[~is_space(self.data)], counts_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.view(pa.large_string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the bytes in each span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = combine(
        sizes.astype(np.uint64),
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)],
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = combine(hashes[pending], chunks)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes
