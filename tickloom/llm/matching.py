"""Joins between wide rows, such as documents, and a lookup table that matches only some of them.

Small lookup tables are broadcast. Larger ones use a sort-merge join, with a Bloom filter on the
join keys to keep most unmatched rows out of the shuffle. The filter has a fixed size, so too many
keys raise its false positive rate but never change the result.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import materialize_and_free_shuffles, temp_column_name
from tickloom.session import IntSetting, fits_broadcast

# Bloom filter size in 64-bit words. At six keys per word, the false positive rate is under 2%.
BLOOM_FILTER_WORDS = IntSetting("spark.tickloom.keyFilterWords", 2**20)
BITS_PER_KEY = 4


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "semi", "anti"] = "inner",
) -> DataFrame:
    """Equi-join ``df`` to a lookup table, preserving column order. Null keys never match."""
    lookup_df = materialize_and_free_shuffles(lookup_df)
    key_aliases = {key: temp_column_name() for key in on}
    aliased_df = lookup_df.withColumnsRenamed(key_aliases)
    condition = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(aliased_df), condition, how).drop(
            *key_aliases.values()
        )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, on, aliased_df.select(*key_aliases.values())
    )
    joined_df = candidates_df.join(aliased_df.hint("merge"), condition, how).drop(
        *key_aliases.values()
    )
    return joined_df.union(unmatched_df) if how == "anti" else joined_df


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, how: Literal["semi", "anti"]
) -> DataFrame:
    """Return the documents whose ``doc_id`` is (``semi``) or is not (``anti``) in ``ids``."""
    return join_lookup(docs, ids.select("doc_id"), ["doc_id"], how)


def split_by_bloom_filter(
    df: DataFrame, on: Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``keys_df`` and non-matches."""
    n_words = BLOOM_FILTER_WORDS.get(df.sparkSession)
    word_col = temp_column_name()
    mask_col = temp_column_name()
    build_word, build_mask = _bloom_word_and_mask(keys_df.columns, n_words)
    bloom_df = keys_df.groupBy(build_word.alias(word_col)).agg(
        F.bit_or(build_mask).alias(mask_col)
    )
    probe_word, probe_mask = _bloom_word_and_mask(on, n_words)
    probed_df = df.join(
        F.broadcast(materialize_and_free_shuffles(bloom_df)),
        probe_word == F.col(word_col),
        "left",
    )
    might_match = F.col(mask_col).bitwiseAND(probe_mask).eqNullSafe(probe_mask)
    for key in on:
        might_match &= F.col(key).isNotNull()
    return probed_df.filter(might_match).drop(word_col, mask_col), probed_df.filter(
        ~might_match
    ).drop(word_col, mask_col)


def _bloom_word_and_mask(
    key_cols: Sequence[str], n_words: int
) -> tuple[Column, Column]:
    """Return a key's word index and bitmask. Keys are hashed as strings to ignore integer width."""
    key_hash = F.xxhash64(*[F.col(name).cast("string") for name in key_cols])
    positions = [
        F.pmod(F.hash(key_hash, F.lit(seed)), F.lit(64)) for seed in range(BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return F.pmod(key_hash, F.lit(n_words)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
