"""Tests that sequence packing preserves all token ids, with no gaps and little padding."""

import zlib
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    run_corpus_sql,
    documents_from_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.packing import assemble_sequences, pack_documents
from tickloom.llm.packing_plan import combinations, nnls, plan_slots
from tickloom.llm.tables import vocabulary_path
from tickloom.llm.tokenizing import with_token_ids


def serialize_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def make_tokenized_docs(lengths):
    rows = [
        (n, serialize_ids(range(n, n + length))) for n, length in enumerate(lengths)
    ]
    return frame("doc_id long, ids binary", rows)


def check_sequence_lengths(pieces, window: int) -> list[int]:
    """Assert that sequence ids and offsets are contiguous and return token counts per sequence."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    assert (
        list(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= window
    )
    return list(token_counts.values())


def test_combinations_fill_the_window():
    expected = [(6,), (5, 1), (4, 2), (4, 1, 1), (3, 3), (3, 2, 1), (2, 2, 2)]
    assert list(combinations(6, 3)) == expected


@pytest.mark.parametrize("shape", [(12, 5), (12, 60)])
def test_nnls_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(0)
    for _ in range(20):
        matrix = rng.integers(0, 3, shape).astype(float)
        target = rng.normal(5, 9, shape[0])
        solution = nnls(matrix, target)
        neg_gradient = (target - matrix @ solution) @ matrix
        assert (
            solution.min() >= 0
            and neg_gradient.max() < 1e-6
            and abs(neg_gradient @ solution) < 1e-6
        )


def test_solver_finds_perfect_packing_where_greedy_fails():
    # Greedy longest-first pairs 51 with 27, whereas 51 + 26 + 23 and 27 + 27 + 46 need no padding.
    histogram = {51: 10**9, 26: 10**9, 23: 10**9, 27: 2 * 10**9, 46: 10**9}
    slots = plan_slots(histogram, 100, max_padding=1)
    assert (
        max(s.position + (s.count - 1) * s.stride + s.length for s in slots)
        == 200 * 10**9
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(name, by_word):
    path = vocabulary_path(name)
    encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    expected = [
        (n, serialize_ids([*encode(text or "").ids, 1]))
        for n, text in make_edge_case_rows()
    ]
    docs = with_conflicting_columns(documents_from_rows(make_edge_case_rows()), "ids")
    assert_rows(
        with_token_ids(docs, path, 1, by_word).select("doc_id", "ids"), expected
    )


def test_every_token_is_packed_exactly_once(at_any_size):
    lengths = [
        *np.random.default_rng(0).integers(1, 150, 60),
        64,
        128,
        5_000,
        *[40] * 90,
    ]
    pieces = pack_documents(make_tokenized_docs(lengths), window=64).collect()
    assert len(check_sequence_lengths(pieces, 64)) == -(-sum(lengths) // 64)
    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces):
        assert piece.start == len(reconstructed[piece.doc_id]) / 4
        assert piece.doc_tokens == lengths[piece.doc_id]
        reconstructed[piece.doc_id] += piece.ids
    assert_rows(make_tokenized_docs(lengths), reconstructed.items())


def test_remainders_are_not_split_when_padding_is_allowed():
    pieces = pack_documents(
        make_tokenized_docs([40] * 5), window=64, max_padding=1
    ).collect()
    assert check_sequence_lengths(pieces, 64) == [40] * 5


def test_packs_duplicates_and_null_doc_ids_but_skips_rows_without_tokens():
    rows = (
        [(1, serialize_ids([7, 8]))] * 2
        + [(None, serialize_ids([9]))] * 2
        + [(2, None), (3, b"")]
    )
    docs = with_conflicting_columns(
        frame("doc_id long, ids binary", rows), "length", "rank", "start", "row"
    )
    pieces = pack_documents(docs, window=3).collect()
    assert check_sequence_lengths(pieces, 3) == [3, 3]
    assert Counter((piece.doc_id, piece.ids) for piece in pieces) == Counter(rows[:4])


def test_empty_input_yields_no_sequences():
    tokenized = with_token_ids(make_documents([]), vocabulary_path("word_bpe_49k.json"))
    assert assemble_sequences(pack_documents(tokenized)).collect() == []


def test_sequences_are_padded_and_track_source_documents():
    sequences = assemble_sequences(
        pack_documents(make_tokenized_docs([6, 1]), 4, 1), 4, pad_id=99
    )
    expected = [
        (0, serialize_ids([0, 1, 2, 3]), [0], [4]),
        (1, serialize_ids([4, 5, 1, 99]), [0, 1], [2, 1]),
    ]
    assert_rows(sequences, expected)


def test_sample_documents_are_packed_with_little_padding_and_few_splits(
    spark, medium_dir
):
    pieces = queries.nnls_packing(spark, medium_dir).collect()
    doc_ids, texts = zip(
        *run_corpus_sql("SELECT doc_id, text FROM documents", medium_dir)
    )
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    ids = {n: [*encoding.ids, 1] for n, encoding in zip(doc_ids, encodings)}
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            serialize_ids(ids[doc_id][start : start + length])
        )
        packed_counts[doc_id] += length
    assert packed_counts == {n: len(tokens) for n, tokens in ids.items()}
    assert np.mean(check_sequence_lengths(pieces, 2048)) >= 0.995 * 2048
    assert len(pieces) <= 1.05 * sum(-(-n // 2048) for n in packed_counts.values())
