"""Pack tokenized documents into fixed-length sequences with little padding and few splits.

Each document fills as many full sequences as possible, and the remainders are bin-packed together.
Only a histogram of their lengths is collected to the driver. The resulting plan assigns a position
to the n-th remainder of each length. Remainders are numbered within each partition, and counts per
partition and length convert those numbers to global ranks, which avoids shuffling them by length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numeric import int_div
from tickloom.llm.packing_plan import Slot, plan_slots
from tickloom.llm.tokenizing import ID_BYTES
from tickloom.operators.lookup import LookupTable
from tickloom.session import new_scratch_path, create_small_df

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "ids",
)
SLOT_SCHEMA = ", ".join(f"{name} long" for name in Slot._fields)


def pack_documents(
    tokenized: DataFrame, window: int = 2048, max_padding: float = 0.01
) -> DataFrame:
    """Split the binary ``ids`` of each ``doc_id`` into pieces and assign them to sequences.

    Each piece has a ``start`` within its document's ``doc_tokens`` tokens, a ``length``, a
    ``sequence_id``, an ``offset`` in that sequence, and its ``ids``. Pieces are contiguous from
    offset 0, and sequence ids are consecutive. A remainder is split only if keeping it whole would
    pad more than the fraction ``max_padding`` of a sequence; 1 disables such splits.

    Every token belongs to exactly one piece, so rows with null or empty ``ids`` produce no pieces,
    and duplicate rows are each packed. Pieces of equal length are assigned in input order. Other
    columns are ignored.
    """
    if window < 1:
        raise ValueError("a sequence holds at least one token")
    spark = tokenized.sparkSession
    pieces = _materialize_pieces(tokenized, window)
    histogram = dict(pieces.groupBy("length").count().collect())
    n_full = histogram.pop(window, 0)
    remainder_slots = plan_slots(histogram, window, max_padding)
    slots = [
        slot._replace(position=slot.position + n_full * window)
        for slot in remainder_slots
    ]
    slots.append(Slot(window, 0, n_full, 0, window))

    rank_in_slot = F.col("rank") - F.col("first")
    pieces_with_slots = _with_rank_within_length(pieces).join(
        F.broadcast(create_small_df(spark, slots, SLOT_SCHEMA)), "length"
    )
    assigned = pieces_with_slots.filter(
        (rank_in_slot >= 0) & (rank_in_slot < F.col("count"))
    )
    return _split_at_sequence_boundaries(
        assigned, F.col("position") + rank_in_slot * F.col("stride"), window
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into padded ``ids``, ``doc_ids`` and ``lengths``.

    The piece lengths give the boundaries for attention masking during training.
    """
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"])
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    sequences = pieces.groupBy("sequence_id").agg(sorted_parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.rpad(concatenated_ids, window * ID_BYTES, padding).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _slice_ids(ids: Column, start: Column, length: Column) -> Column:
    return F.substring(
        ids, (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )


def _materialize_pieces(tokenized: DataFrame, window: int) -> DataFrame:
    """Write full windows and remainders to Parquet, so planning can prune the ``ids`` column."""
    n_tokens = int_div(F.octet_length("ids"), ID_BYTES).alias("doc_tokens")
    documents = tokenized.select("doc_id", "ids", n_tokens).filter("doc_tokens > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(window))

    def split_into_windows(ids: Column) -> Column:
        return F.transform(starts, lambda start: _slice_ids(ids, start, F.lit(window)))

    # Binding the ids to a lambda argument copies them from the row once instead of once per window.
    windows = F.transform(F.array("ids"), split_into_windows)[0]
    pieces = documents.select(
        "doc_id", "doc_tokens", F.posexplode(windows).alias("number", "ids")
    )
    pieces = (
        pieces.withColumn("start", F.col("number").cast("long") * window)
        .withColumn("length", int_div(F.octet_length("ids"), ID_BYTES))
        .sortWithinPartitions("length")
        .withColumns(
            {"task": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    path = new_scratch_path(tokenized.sparkSession, "token-pieces")
    pieces.write.option("parquet.enable.dictionary#ids", False).parquet(
        path, compression="zstd"
    )
    return tokenized.sparkSession.read.schema(pieces.schema).parquet(path)


def _with_rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add each piece's 0-based ``rank`` among pieces of the same length."""
    group_keys = ["length", "task"]
    group_stats = pieces.groupBy(group_keys).agg(
        F.min("number").alias("base"), F.count("*").alias("n")
    )
    n_preceding = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col(
        "n"
    )
    rank_offsets = group_stats.select(
        *group_keys, (n_preceding - F.col("base")).alias("shift")
    )
    pieces_with_offsets = LookupTable(rank_offsets, group_keys).attach(pieces)
    return pieces_with_offsets.withColumn("rank", F.col("number") + F.col("shift"))


def _split_at_sequence_boundaries(
    pieces: DataFrame, position: Column, window: int
) -> DataFrame:
    positioned = pieces.withColumn("position", position)
    head_length = F.least("length", window - F.col("position") % window)
    parts = F.array(
        F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("taken")),
        F.struct(
            head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
        ),
    )
    part_offset = F.col("skipped")
    part_length = F.col("taken")
    updated_columns = {
        "start": F.col("start") + part_offset,
        "length": part_length,
        "sequence_id": int_div(F.col("position") + part_offset, window),
        "offset": (F.col("position") + part_offset) % window,
        "ids": _slice_ids(F.col("ids"), part_offset, part_length),
    }
    return (
        positioned.select("*", F.inline(parts))
        .filter(part_length > 0)
        .withColumns(updated_columns)
        .select(*PIECE_COLUMNS)
    )
