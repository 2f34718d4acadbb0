"""Tests that lookup joins match regular joins while shuffling few unmatched rows."""

import pytest
from pyspark.sql import functions as F

from tests.building import configured, frame
from tests.comparing import assert_rows
from tests.llm.corpora import with_conflicting_columns
from tickloom.llm.matching import (
    BLOOM_FILTER_WORDS,
    join_lookup,
    filter_by_ids,
    split_by_bloom_filter,
)


def test_edge_case_join_keys_match_regular_join(at_any_size):
    rows = [("a", 1), ("a", 1), (None, 2), ("c", None), ("d", 2**40), ("e", -3)]
    docs = with_conflicting_columns(frame("text string, doc_id long", rows), "word")
    lookup = frame(
        "doc_id int, label int", [(1, 0), (-3, 0), (-3, 1), (None, 1), (9, 1)]
    )
    joined = join_lookup(docs, lookup, ["doc_id"])
    assert joined.columns == [*docs.columns, "label"]
    assert_rows(
        joined.select("text", "label"), [("a", 0), ("a", 0), ("e", 0), ("e", 1)]
    )
    for how, texts in {"semi": ["a", "a", "e"], "anti": [None, "c", "d"]}.items():
        filtered = filter_by_ids(docs, lookup, how)
        assert filtered.columns == docs.columns
        assert_rows(filtered.select("text"), [(text,) for text in texts])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(60_000)
    is_match = F.col("id") % 10 == 0
    with configured(spark, {BLOOM_FILTER_WORDS.key: "1000"}):
        candidates, unmatched = split_by_bloom_filter(df, ["id"], df.filter(is_match))
    n_matches, n_candidates = candidates.agg(F.count_if(is_match), F.count("*")).first()
    assert n_matches == 6_000 and n_candidates + unmatched.count() == 60_000
    assert n_candidates - n_matches < 0.02 * 54_000


@pytest.mark.parametrize("n_listed", [0, 500])
def test_anti_join_handles_empty_lookup_and_saturated_bloom_filter(
    spark, as_if_huge, n_listed
):
    docs = spark.range(600).toDF("doc_id")
    with configured(spark, {BLOOM_FILTER_WORDS.key: "1"}):
        unmatched = filter_by_ids(docs, docs.filter(F.col("doc_id") < n_listed), "anti")
    assert_rows(unmatched, [(doc_id,) for doc_id in range(n_listed, 600)])
