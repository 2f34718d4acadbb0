"""Test that shards are balanced, positions are contiguous, and rebalancing limits data movement."""

import zlib
from collections import Counter, defaultdict

import pytest

from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    run_corpus_sql,
    documents_from_rows,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.llm.sharding import (
    SlotMap,
    assign_shards,
    plan_shards,
    rebalance,
    with_positions,
)


def get_shard_sizes(rows) -> list[int]:
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    return [sizes[shard] for shard in range(len(sizes))]


def assert_contiguous_positions(rows, column: str) -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[column])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.fixture
def corpus(spark):
    """Return a skewed corpus of duplicate pairs plus one hot text in a third of all rows."""
    text_expr = (
        "if(id % 3 = 0, repeat('hot', 20), repeat(id div 3 || ' ', 1 + id div 3 % 20))"
    )
    return spark.range(9_000).selectExpr("id AS doc_id", f"{text_expr} AS text")


def test_duplicates_are_colocated_unless_they_cause_skew(corpus):
    rows = assign_shards(corpus, plan_shards(corpus, 8, n_slots=1024)).collect()
    assert len(get_shard_sizes(rows)) == 8 and max(get_shard_sizes(rows)) < 1.01 * min(
        get_shard_sizes(rows)
    )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_text.pop("hot" * 20) == 8 and set(shards_per_text.values()) == {1}


@pytest.mark.parametrize("n_shards", [7, 9])
def test_resharding_moves_about_one_shard_of_data(corpus, n_shards):
    old_map = plan_shards(corpus, 8, n_slots=1024)
    new_map = rebalance(corpus, old_map, n_shards)
    before, after = (
        sorted(assign_shards(corpus, m).collect()) for m in (old_map, new_map)
    )
    assert [row.virtual_slot for row in before] == [row.virtual_slot for row in after]
    assert len(get_shard_sizes(after)) == n_shards and max(
        get_shard_sizes(after)
    ) < 1.02 * min(get_shard_sizes(after))
    moved_bytes = sum(
        old.size for old, new in zip(before, after) if old.shard != new.shard
    )
    assert moved_bytes < 1.1 * sum(get_shard_sizes(after)) / 8


def test_slot_maps_are_versioned_and_change_only_with_corpus(spark, corpus, tmp_path):
    initial_docs = corpus.filter("doc_id < 2000")
    map_dir = str(tmp_path)
    old_map = plan_shards(initial_docs, 8, n_slots=1024)
    assert rebalance(initial_docs, old_map).shard_of_slot == old_map.shard_of_slot
    new_map = rebalance(corpus, old_map)
    new_sizes = get_shard_sizes(assign_shards(corpus, new_map).collect())
    assert max(new_sizes) < 1.02 * min(new_sizes)
    assert (
        0
        < sum(a != b for a, b in zip(old_map.shard_of_slot, new_map.shard_of_slot))
        < 50
    )
    old_map.save(spark, map_dir)
    new_map.save(spark, map_dir)
    assert (SlotMap.load(spark, map_dir, 1), SlotMap.load(spark, map_dir)) == (
        old_map,
        new_map,
    )
    with pytest.raises(FileExistsError):
        old_map.save(spark, map_dir)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_is_assigned_one_position(rows):
    docs = with_conflicting_columns(
        documents_from_rows(rows), "size", "shard", "position", "virtual_slot", "key"
    )
    slot_map = plan_shards(docs, 3, n_slots=64)
    result = with_positions(assign_shards(docs, slot_map), slot_map)
    expected = [(n, len((text or "").encode()) + 8, "theirs") for n, text in rows]
    assert_rows(result.select("doc_id", "size", "key"), expected)
    assert_contiguous_positions(result.collect(), "position")


def test_rejects_fewer_slots_than_shards():
    with pytest.raises(ValueError):
        plan_shards(make_documents(["a"]), 10, n_slots=4)


def test_sample_documents_are_sharded_evenly_without_python_udfs(spark, medium_dir):
    shards = queries.virtual_slot_shards(spark, medium_dir)
    texts = run_corpus_sql("SELECT doc_id, encode(text) FROM documents", medium_dir)
    expected = [
        (n, len(text) + 8, zlib.crc32(text), "bytes", None) for n, text in texts
    ]
    assert_rows(
        shards.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    rows = shards.collect()
    assert len(get_shard_sizes(rows)) == 24 and max(get_shard_sizes(rows)) < 1.01 * min(
        get_shard_sizes(rows)
    )
    assert_contiguous_positions(rows, "slot")
    assert "Python" not in shards._jdf.queryExecution().executedPlan().toString()
