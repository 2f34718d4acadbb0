"""Test that each pipeline stage removes the bad data it targets and preserves clean documents."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    prose,
    documents_from_rows,
    with_conflicting_columns,
)
from tickloom.llm.tables import SCHEMAS, vocabulary_path
from tickloom.llm.tokenizing import with_token_ids
from tickloom.sources.catalog import table_path


def write(data_dir, name: str, rows) -> str:
    frame(SCHEMAS[name], rows).coalesce(2).write.parquet(
        table_path(str(data_dir), name)
    )
    return str(data_dir)


def test_output_sequences_contain_only_clean_text(spark, tmp_path):
    clean = {n: prose(n, 120) for n in range(60)}
    spam = {n: prose(n, 120).replace(" ", "### ") for n in range(100, 115)}
    # "grobnak" is a made-up toxic word.
    toxic = {n: prose(n, 120).replace(".", " grobnak.", 3) for n in range(200, 225)}
    duplicate_or_invalid = {
        300: clean[0],
        301: clean[1] + " One more.",
        302: "Too short.",
        303: None,
    }
    with_shared_passage = {n: f"{prose(999, 60)}\n{prose(n, 120)}" for n in (400, 401)}
    texts = clean | spam | toxic | duplicate_or_invalid | with_shared_passage
    write(
        tmp_path,
        "documents",
        [(n, text, "xx", None, None) for n, text in texts.items()],
    )
    labels = [
        (n, int(n not in spam), int(n in toxic)) for n in texts if n % 5 and n < 300
    ]

    token_ids_by_doc = defaultdict(bytes)
    for chunk in sorted(
        corpus_pipeline.run(spark, write(tmp_path, "labels", labels)).collect()
    ):
        token_ids_by_doc[chunk.doc_id] += chunk.ids
    expected_docs = documents_from_rows(
        [*clean.items(), *[(n, prose(n, 120)) for n in with_shared_passage]]
    )
    expected = with_token_ids(
        expected_docs, vocabulary_path("word_bpe_49k.json"), end_id=1
    )
    assert_rows(expected.select("doc_id", "ids"), token_ids_by_doc.items())


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("quality_rules", [9, 10, 10, None, None]),
        ("toxicity", [doc_id for doc_id, _ in make_edge_case_rows()]),
        ("near_duplicates", [*range(11), None, None, None]),
        ("repeated_passages", [*range(8), 9, None, None, None]),
    ],
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path, name, survivors):
    docs = with_conflicting_columns(
        documents_from_rows(make_edge_case_rows()),
        "kept",
        "score",
        "n_words",
        "n_removed",
        "count",
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    data_dir = write(tmp_path, "labels", [(None, 1, 1), (9, None, None)])
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    rows = result.collect()
    assert result.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert sorted((row.doc_id for row in rows), key=str) == sorted(survivors, key=str)


def test_removing_repeated_passages_updates_n_chars(spark, tmp_path):
    docs = make_documents([f"{prose(1, 40)} {suffix}" for suffix in ("a", "bé")])
    docs = docs.withColumn("n_chars", F.lit(0))
    deduplicated = corpus_pipeline.cut_repeats(spark, docs, str(tmp_path))
    assert_rows(deduplicated, [(0, "a", 1), (1, "bé", 2)])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write(tmp_path, "documents", [])
    assert corpus_pipeline.run(spark, write(tmp_path, "labels", [])).collect() == []
