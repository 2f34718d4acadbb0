"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

Records are hashed into thousands of fixed slots. Only the slot-to-shard map changes, so
rebalancing or adding shards reassigns a few whole slots and leaves all other records in place.
Identical texts share a slot, unless their combined size exceeds half a shard; these hot texts are
hashed by ``doc_id`` instead to avoid skew. All record-level work uses the DataFrame API; only
per-slot totals and at most two hot text hashes per shard are collected to the driver.
"""

import heapq
import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.sources import filesystem

# Per-record overhead on top of the text: the size of the id.
RECORD_BYTES = 8


@dataclass(frozen=True)
class SlotMap:
    """A slot-to-shard assignment, plus the hashes of the hot texts distributed across slots."""

    version: int
    n_shards: int
    shard_of_slot: list[int]
    heavy_texts: list[int]

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write this version to ``directory``. An existing version is never overwritten."""
        filesystem.publish_json(
            spark, f"{directory}/{self.version:06d}.json", asdict(self)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version of the map, defaulting to the latest."""
        names = (
            filesystem.list_names(spark, directory)
            if version is None
            else [f"{version:06d}.json"]
        )
        if not names:
            raise FileNotFoundError(f"{directory} holds no slot map")
        return cls(**filesystem.read_json(spark, f"{directory}/{names[-1]}"))


def plan_shards(docs: DataFrame, n_shards: int, n_slots: int = 8192) -> SlotMap:
    """Build the initial map by assigning each slot, largest first, to the least-loaded shard."""
    if not 0 < n_shards <= n_slots:
        raise ValueError(
            "there must be at least one shard, and at least one slot per shard"
        )
    hot_hashes = _find_hot_text_hashes(docs, n_shards)
    sizes = _sum_by_slot(docs, _virtual_slot(n_slots, hot_hashes), _size(), n_slots)
    return SlotMap(
        1,
        n_shards,
        _place_unassigned_slots([None] * n_slots, sizes, n_shards),
        hot_hashes,
    )


def rebalance(
    docs: DataFrame,
    current: SlotMap,
    n_shards: int | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next version of a slot map after the corpus or the shard count has changed.

    Slots move from overloaded shards to the least-loaded one until loads differ by at most
    ``tolerance`` times the mean load, or no move improves the balance. Records only change slots
    when their text becomes hot or stops being hot.
    """
    n_shards, n_slots = n_shards or current.n_shards, len(current.shard_of_slot)
    hot_hashes = _find_hot_text_hashes(docs, n_shards)
    sizes = _sum_by_slot(docs, _virtual_slot(n_slots, hot_hashes), _size(), n_slots)
    retained = [shard if shard < n_shards else None for shard in current.shard_of_slot]
    assignments = _place_unassigned_slots(retained, sizes, n_shards)
    _balance_loads(assignments, sizes, n_shards, tolerance * sum(sizes) / n_shards)
    return SlotMap(current.version + 1, n_shards, assignments, hot_hashes)


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each row's ``size``, ``virtual_slot`` and ``shard``, without a shuffle.

    Null text is treated as empty and a null id is hashed like any other. Duplicate rows are kept
    and share a slot. Existing columns with these names are overwritten, and shards may be empty.
    """
    slot = _virtual_slot(len(slot_map.shard_of_slot), slot_map.heavy_texts)
    with_slots = docs.withColumns({"size": _size(), "virtual_slot": slot})
    return with_slots.withColumn(
        "shard", _lookup_by_slot(slot_map.shard_of_slot).cast("int")
    )


def with_positions(sharded: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add a contiguous, 0-based ``position`` per shard, ordered by virtual slot and ``doc_id``.

    Sorts within slots, never across a whole shard. Tied rows get consecutive positions.
    """
    counts = _sum_by_slot(
        sharded, F.col("virtual_slot"), F.lit(1), len(slot_map.shard_of_slot)
    )
    shard_counts, slot_offsets = defaultdict(int), []
    for shard, count in zip(slot_map.shard_of_slot, counts, strict=True):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += count
    row_number = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy("doc_id")
    )
    return sharded.withColumn(
        "position", _lookup_by_slot(slot_offsets) + row_number - 1
    )


def _size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _virtual_slot(n_slots: int, hot_hashes: Sequence[int]) -> Column:
    key = F.when(
        _text_hash().isin(hot_hashes), F.xxhash64(F.col("doc_id").cast("long"))
    )
    return F.pmod(key.otherwise(_text_hash()), F.lit(n_slots)).cast("int")


def _lookup_by_slot(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<long>")[F.col("virtual_slot")]


def _find_hot_text_hashes(docs: DataFrame, n_shards: int) -> list[int]:
    """Return the hashes of texts whose copies total more than half the mean shard size.

    There are always fewer than ``2 * n_shards`` of them.
    """
    records = docs.select(_text_hash().alias("key"), _size().alias("size"))
    # The grand total sorts first, since no text's total exceeds it and its key is null.
    totals = records.rollup("key").agg(F.sum("size").alias("size"))
    largest = totals.orderBy(F.desc("size"), "key").take(2 * n_shards + 1)
    return sorted(
        key for key, size in largest[1:] if 2 * n_shards * size > largest[0].size
    )


def _sum_by_slot(
    docs: DataFrame, slot: Column, value: Column, n_slots: int
) -> list[int]:
    totals = dict(docs.groupBy(slot).agg(F.sum(value)).collect())
    return [totals.get(slot_id, 0) for slot_id in range(n_slots)]


def _compute_shard_loads(
    assignments: Sequence[int | None], sizes: Sequence[int], n_shards: int
) -> list[int]:
    loads = [0] * n_shards
    for shard, size in zip(assignments, sizes, strict=True):
        if shard is not None:
            loads[shard] += size
    return loads


def _place_unassigned_slots(
    assignments: Sequence[int | None], sizes: Sequence[int], n_shards: int
) -> list[int]:
    """Greedily place unassigned slots. Empty slots go round-robin to spread future records."""
    updated = list(assignments)
    load_heap = sorted(
        (load, shard)
        for shard, load in enumerate(_compute_shard_loads(assignments, sizes, n_shards))
    )
    unassigned = [slot for slot, shard in enumerate(assignments) if shard is None]
    for i, slot in enumerate(sorted(unassigned, key=lambda slot: -sizes[slot])):
        load, shard = load_heap[0]
        updated[slot] = shard if sizes[slot] else i % n_shards
        heapq.heapreplace(load_heap, (load + sizes[slot], shard))
    return updated


def _balance_loads(
    assignments: list[int], sizes: Sequence[int], n_shards: int, max_gap: float
) -> None:
    """Reassign slots to the least-loaded shard, in place. Every move reduces load variance."""
    loads = _compute_shard_loads(assignments, sizes, n_shards)
    shard_slots = defaultdict(list)
    for slot, shard in enumerate(assignments):
        shard_slots[shard].append(slot)
    while True:
        target, *sources = sorted(range(n_shards), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            if gap > max_gap and (
                movable := [s for s in shard_slots[source] if 0 < sizes[s] < gap]
            ):
                break
        else:
            return
        _, slot = min((abs(2 * sizes[slot] - gap), slot) for slot in movable)
        shard_slots[source].remove(slot)
        shard_slots[target].append(slot)
        loads[source] -= sizes[slot]
        loads[target] += sizes[slot]
        assignments[slot] = target
