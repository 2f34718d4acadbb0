"""Tests for the helpers shared by all text operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_rows
from tests.llm.corpora import make_documents, with_conflicting_columns, split_words
from tickloom.llm.batches import (
    BATCH_BYTES,
    add_columns,
    apply_preserving_columns,
    map_batches,
    sanitized_text,
)
from tickloom.llm.memo import BoundedCache
from tickloom.llm.words import Words, encode_tuples


@settings(deadline=None)
@given(st.lists(st.text("ab é\t\n\x0b\x1f\u00a0") | st.text("ab", min_size=60)))
def test_words_are_split_encoded_and_hashed_bytewise(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    word_ids, vocabulary = words.numbered()
    assert vocabulary.take(word_ids).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(zip(hashes, expected))) == len(vocabulary)


def test_encode_tuples_avoids_overflow_collisions():
    columns = np.random.default_rng(0).choice([0, 2**31 - 1], (6, 500))
    codes = encode_tuples(list(columns))
    assert len(set(codes)) == len(set(zip(codes, *columns))) == len(set(zip(*columns)))


def test_bounded_cache_respects_capacity_and_retains_oldest_entries():
    squares = BoundedCache(lambda n: n * n, capacity=8)
    assert [squares[n] for n in range(100)] == [n * n for n in range(100)]
    assert len(squares) <= 8 and 0 in squares


def test_python_batches_stay_within_tolerance_of_byte_limit(spark):
    texts = spark.range(0, 2_000, 1, 1).select(
        F.repeat(F.lit("x"), 1_000).alias("text")
    )
    sizes = add_columns(
        texts, lambda b: [[b.nbytes] * len(b)], ["text"], "size long"
    ).select("size")
    sizes = sizes.union(map_batches(texts, lambda b: [[b.nbytes]], "size long"))
    assert sizes.agg(F.max("size")).first()[0] < 1.1 * BATCH_BYTES.get(spark)


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The bytes are intentionally invalid UTF-8.
    malformed = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert_rows(malformed.select(sanitized_text()), [("a\ufffdb",)])


def test_transform_preserves_passthrough_columns():
    def transform(df):
        updates = {"kept": F.col("doc_id") > 0, "text": F.upper("text")}
        return df.withColumns(updates).filter("kept")

    docs = with_conflicting_columns(make_documents(["a", "b"]), "kept")
    result = apply_preserving_columns(docs, transform)
    assert result.columns == docs.columns
    assert_rows(result, [(1, "B", "theirs", "theirs")])
