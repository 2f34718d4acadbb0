"""Byte-level BPE for DataFrames: encoding, decoding and incremental re-encoding after edits.

Texts are split into chunks at guaranteed pre-tokenization boundaries. Each distinct chunk in a
batch is encoded once by :class:`~tickloom.llm.prefix_bpe.PrefixEncoder`, and frequent chunks are
cached per worker. No shuffle is required.
"""

from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.llm.batches import Columns, add_columns, cache_per_worker, sanitized_text
from tickloom.llm.memo import BoundedCache
from tickloom.llm.prefix_bpe import PrefixEncoder, read_ranks
from tickloom.llm.words import (
    concat_binary_groups,
    from_raw_bytes,
    is_letter,
    is_space,
    counts_to_offsets,
    to_raw_bytes,
)

# Published pre-tokenization regex for the 50k byte-level vocabularies. Tokens never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
CHUNK_CACHE_SIZE = 500_000


class ByteBpe:
    """BPE tokenizer for the ``.tiktoken`` file at ``path``, which only the driver needs to read.

    All methods operate row by row, so duplicate rows are preserved and empty input gives empty
    output. Existing columns with the same names as the output columns are overwritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        ranks = read_ranks(path)
        self._encoder = cache_per_worker(spark, _TextEncoder, ranks)
        self._spellings = cache_per_worker(spark, _spellings, ranks)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize the full ``text`` into an ``ids`` column, which is empty for null or empty text.

        Special token strings are encoded as ordinary text.
        """
        encoder = self._encoder
        return add_columns(
            docs,
            lambda texts: [encoder().encode(texts)],
            [sanitized_text()],
            "ids array<int>",
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column, skipping null and unknown ids."""
        vocab = self._spellings
        return add_columns(
            encoded_df,
            lambda ids: [_decode_ids(ids, vocab())],
            [_ids()],
            "decoded binary",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`encode` then :meth:`decode` in one Python worker per task instead of two."""
        encoder, vocab = self._encoder, self._spellings

        def encode_and_decode(texts: pa.Array) -> Columns:
            ids = encoder().encode(texts)
            return [ids, _decode_ids(ids, vocab())]

        return add_columns(
            docs,
            encode_and_decode,
            [sanitized_text()],
            "ids array<int>, decoded binary",
        )

    def edit(
        self,
        encoded_df: DataFrame,
        start: ColumnOrName,
        stop: ColumnOrName,
        replacement: ColumnOrName,
    ) -> DataFrame:
        """Update ``ids`` to reflect replacing bytes ``start:stop`` with the text ``replacement``.

        Only the affected chunks are re-encoded, and the result is identical to encoding the edited
        text from scratch. Offsets are clamped to the text and rounded down to a character boundary.
        A null offset means the end of the text, and a null ``replacement`` is treated as empty.
        """
        encoder, vocab = self._encoder, self._spellings

        def apply_edits(ids: pa.Array, *edit_columns: pa.Array) -> Columns:
            rows = zip(
                ids, *[column.to_pylist() for column in edit_columns], strict=True
            )
            new_ids = [
                _reencode_after_edit(encoder(), vocab(), old_ids.values, *edit)
                for old_ids, *edit in rows
            ]
            return [pa.array(new_ids, pa.list_(pa.int32()))]

        offsets = [to_column(offset).cast("long") for offset in (start, stop)]
        new_bytes = F.coalesce(F.make_valid_utf8(replacement), F.lit("")).cast("binary")
        return add_columns(
            encoded_df, apply_edits, [_ids(), *offsets, new_bytes], "ids array<int>"
        )

    def append(self, encoded_df: DataFrame, suffix: ColumnOrName) -> DataFrame:
        """Update ``ids`` to reflect appending ``suffix`` to the text."""
        return self.edit(encoded_df, F.lit(None), F.lit(None), suffix)


def _ids() -> Column:
    return F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>"))


def _spellings(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build the id-to-bytes lookup array, with a trailing empty entry for unknown ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 2)], pa.large_binary()
    )


def _known(ids: pa.Array, vocab: pa.Array) -> np.ndarray:
    values = ids.fill_null(-1).to_numpy()
    unknown_id = len(vocab) - 1
    return np.where((values < 0) | (values > unknown_id), unknown_id, values)


def _decode_ids(ids: pa.Array, vocab: pa.Array) -> pa.Array:
    offsets = counts_to_offsets(ids.value_lengths().to_numpy())
    return concat_binary_groups(vocab, _known(ids.flatten(), vocab), offsets)


def _find_safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a ``SPLIT_PATTERN`` match is guaranteed to start.

    A match always starts at the last whitespace character before non-whitespace, and at any ASCII
    non-letter that follows a letter.
    """
    space_mask = is_space(data)
    letter_mask = is_letter(data)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1 : len(data)] = letter_mask[:-1] & ~letter_mask[1:] & (data[1:] < 0x80)
    last_spaces = np.flatnonzero(space_mask[:-1] & ~space_mask[1:])
    is_split[
        last_spaces[
            ~np.isin(data[last_spaces + 1], MULTIBYTE_SPACE_LEAD_BYTES, kind="sort")
        ]
    ] = True
    return is_split


class _TextEncoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._pieces = PrefixEncoder(ranks)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._chunks = BoundedCache(self._encode_chunk, CHUNK_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_raw_bytes(texts)
        is_split = _find_safe_split_offsets(data)
        # A split at a text's last byte may rely on lookahead into the next text, so discard it.
        is_split[text_offsets - 1] = False
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        chunks = from_raw_bytes(data, splits).dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            list(map(self._chunks.__getitem__, unique_chunks)), pa.large_binary()
        )
        chunk_offsets = np.searchsorted(splits, text_offsets)
        id_bytes, byte_offsets = to_raw_bytes(
            concat_binary_groups(packed_ids, chunks.indices, chunk_offsets)
        )
        return pa.ListArray.from_arrays(byte_offsets // 4, id_bytes.view(np.int32))

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if chunk.removeprefix(b" ").isalpha() or len(pieces := self._split(chunk)) == 1:
            return array("i", self._pieces.encode(chunk)).tobytes()
        return b"".join([self._chunks[piece] for piece in pieces])

    def _split(self, chunk: bytes) -> list[bytes]:
        pieces = self._pattern.findall(chunk.decode(errors="surrogateescape"))
        return [piece.encode(errors="surrogateescape") for piece in pieces]


def _find_char_start(data: bytes, offset: int | None) -> int:
    offset = len(data) if offset is None else min(max(offset, 0), len(data))
    while 0 < offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset


def _reencode_after_edit(
    encoder: _TextEncoder,
    vocab: pa.Array,
    old_ids: pa.Array,
    start: int | None,
    stop: int | None,
    replacement: bytes,
) -> np.ndarray:
    ids = _known(old_ids, vocab)
    ids = ids[ids < len(vocab) - 1]
    data, token_starts = to_raw_bytes(vocab.take(ids))
    splits = np.flatnonzero(_find_safe_split_offsets(data))
    text = data.tobytes()
    start = _find_char_start(text, start)
    stop = max(start, _find_char_start(text, stop))
    # A split depends on one byte before it and two after, so these two stay valid after the edit.
    left = splits[splits + 2 <= start].max(initial=0)
    right = splits[splits > stop].min(initial=len(text))
    new_ids = encoder.encode(
        pa.array([text[left:start] + replacement + text[stop:right]])
    ).flatten()
    prefix_end, suffix_start = np.searchsorted(token_starts, [left, right])
    return np.concatenate(
        [ids[:prefix_end], new_ids.to_numpy(), ids[suffix_start:]], dtype=np.int32
    )
