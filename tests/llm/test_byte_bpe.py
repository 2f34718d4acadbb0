"""Tests that BPE via prefix dynamic programming matches tiktoken, including after edits."""

import random
from itertools import pairwise

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    sha256,
    run_corpus_sql,
    documents_from_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tickloom.llm.prefix_bpe import START, PrefixEncoder, read_ranks
from tickloom.llm.tables import vocabulary_path

FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\x85'.=0aé漢«",
    "  ",
    "'s",
    "'ll",
    "the",
    " in",
    "ing",
    "🙂",
]
piece_strategy = st.binary(min_size=1) | st.text(
    "aeinst-= ", min_size=1, max_size=200
).map(str.encode)


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    ranks = read_ranks(path)
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(path):
    return PrefixEncoder(read_ranks(path))


@pytest.fixture(scope="module")
def bpe(spark, path):
    return ByteBpe(spark, path)


def reference_bpe_encode(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode bytes with naive BPE, repeatedly merging the lowest-ranked pair."""
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def random_text(rng: random.Random, max_fragments: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_prefix_table_encodes_every_prefix(name):
    ranks = read_ranks(vocabulary_path(name))
    encoder = PrefixEncoder(ranks)

    @settings(deadline=None)
    @given(piece_strategy)
    def check_prefixes(data):
        table = encoder.extend([START], data)
        for end in range(len(data) + 1):
            assert encoder.read(table[: end + 1]) == reference_bpe_encode(
                data[:end], ranks
            )

    check_prefixes()


@settings(deadline=None)
@given(piece_strategy, piece_strategy, piece_strategy)
def test_prefix_table_is_reusable_up_to_edit_offset(encoder, prefix, old, new):
    reused = encoder.extend([START], prefix + old)[: len(prefix) + 1]
    assert encoder.extend(reused, prefix + new) == encoder.extend([START], prefix + new)


def test_edge_case_texts_match_tiktoken_and_round_trip(bpe, library):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (n, random_text(rng, 12)) for n in range(100, 3_000)
    ]
    result = bpe.decode(
        bpe.encode(
            with_conflicting_columns(documents_from_rows(rows), "ids", "decoded")
        )
    )
    expected = [
        (n, library.encode_ordinary(text or ""), (text or "").encode())
        for n, text in rows
    ]
    assert_rows(result.select("doc_id", "ids", "decoded"), expected)


def test_edits_and_appends_match_encoding_from_scratch(bpe, library):
    rng = random.Random(1)
    rows = []
    edited = []
    appended = []
    for row_id in range(1_500):
        prefix, old, suffix, new = (random_text(rng, limit) for limit in (8, 2, 8, 2))
        span = len(prefix.encode()), len((prefix + old).encode())
        rows.append(
            (row_id, library.encode_ordinary(prefix + old + suffix), *span, new)
        )
        edited.append((row_id, library.encode_ordinary(prefix + new + suffix)))
        appended.append((row_id, library.encode_ordinary(prefix + old + suffix + new)))
    encoded = frame(
        "n int, ids array<int>, start int, stop int, new string", rows
    ).coalesce(1)
    assert_rows(bpe.edit(encoded, "start", "stop", "new").select("n", "ids"), edited)
    assert_rows(bpe.append(encoded, "new").select("n", "ids"), appended)


def test_handles_null_unknown_and_out_of_range_input(bpe, library):
    hello = library.encode_ordinary("hello")
    accent = library.encode_ordinary("aé")
    rows = [
        (None, 5, 2, "x"),
        ([-1, *hello, None, 10**9], -4, 1, None),
        (accent, 2, 99, "b"),
    ]
    encoded = frame("ids array<int>, start int, stop int, new string", rows).coalesce(1)
    assert_rows(
        bpe.decode(encoded).select("decoded"), [(b"",), (b"hello",), ("aé".encode(),)]
    )
    edited = bpe.decode(bpe.edit(encoded, "start", "stop", "new"))
    assert_rows(edited.select("decoded"), [(b"x",), (b"ello",), (b"ab",)])
    assert bpe.decode(bpe.encode(make_documents([]))).collect() == []


def test_sample_documents_round_trip(spark, small_dir, library):
    expected = []
    for doc_id, text in run_corpus_sql("SELECT doc_id, text FROM documents", small_dir):
        ids = library.encode_ordinary(text)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        )
    assert_rows(queries.byte_bpe_round_trip(spark, small_dir), expected)
