"""Tokenize with Hugging Face ``tokenizers``, packing ids as bytes for SQL to slice and concat."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.batches import add_columns, cache_per_worker, sanitized_text
from tickloom.llm.memo import evict_if_full
from tickloom.llm.words import (
    Words,
    concat_binary_groups,
    from_raw_bytes,
    is_letter,
    to_raw_bytes,
)

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
WORD_CACHE_SIZE = 600_000
WORDS_PER_CALL = 256
# A rare single-token word that delimits the words batched into one tokenizer call.
SEPARATOR = " ^ "


def with_token_ids(
    docs: DataFrame, path: str, end_id: int | None = None, by_word: bool = False
) -> DataFrame:
    """Add ``ids``: the untruncated token ids, then ``end_id``, as little-endian 32-bit integers.

    Null text is treated as empty. Set ``by_word`` for a tokenizer that drops whitespace and splits
    words from punctuation: each distinct word is then tokenized once, which gives the same ids
    several times faster. The tokenizer file at ``path`` only needs to exist on the driver.
    """
    tokenizer_cls = _WordTokenizer if by_word else _TextTokenizer
    get_tokenizer = cache_per_worker(
        docs.sparkSession, tokenizer_cls, _load_tokenizer_config(path)
    )
    suffix = np.array([] if end_id is None else [end_id], ID_TYPE).tobytes()
    tokenized = add_columns(
        docs,
        lambda texts: [get_tokenizer().ids(texts)],
        [sanitized_text()],
        "ids binary",
    )
    return tokenized.withColumn("ids", F.concat("ids", F.lit(suffix)))


def _load_tokenizer_config(path: str) -> str:
    config = json.loads(Path(path).read_bytes())
    return json.dumps(config | {"truncation": None, "padding": None})


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and punctuation (``!`` to ``/``) to reduce distinct words."""
    data, offsets = to_raw_bytes(texts)
    is_punctuation = (data >= ord("!")) & (data <= ord("/"))
    splits = 1 + np.flatnonzero(is_letter(data[:-1]) & is_punctuation[1:])
    return from_raw_bytes(
        np.insert(data, splits, ord(" ")), offsets + splits.searchsorted(offsets)
    )


class _TextTokenizer:
    def __init__(self, config_json: str):
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(config_json)

    def ids(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def _encode(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


class _WordTokenizer(_TextTokenizer):
    def __init__(self, config_json: str):
        super().__init__(config_json)
        (self._separator,) = self._encode(SEPARATOR)
        self._known: dict[str, bytes] = {}

    def ids(self, texts: pa.Array) -> pa.Array:
        words = Words.of(_separate_punctuation(texts))
        word_indexes, distinct_words = words.numbered()
        vocab = distinct_words.to_numpy(zero_copy_only=False)
        packed_ids = np.array(list(map(self._known.get, vocab)), object)
        cache_misses = np.flatnonzero(np.equal(packed_ids, None))
        evict_if_full(self._known, WORD_CACHE_SIZE)
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch = cache_misses[start : start + WORDS_PER_CALL]
            packed_ids[batch] = self._encode_words(vocab[batch]).to_numpy(
                zero_copy_only=False
            )
            self._known.update(zip(vocab[batch], packed_ids[batch], strict=True))
        return concat_binary_groups(
            pa.array(packed_ids, pa.large_binary()), word_indexes, words.bounds
        )

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        ids = self._encode(SEPARATOR.join(["", *words, ""]))
        separator_indexes = np.flatnonzero(ids == self._separator)
        if len(separator_indexes) != len(words) + 1:
            return super().ids(pa.array(words))
        offsets = (separator_indexes - np.arange(len(separator_indexes))) * ID_BYTES
        return from_raw_bytes(np.delete(ids, separator_indexes), offsets)
