"""Substring deduplication: use recompression to remove every passage repeated in a corpus.

Shuffling a fingerprint of each window would move several times the corpus size. Instead:

1. Recompression assigns each window an anchor symbol. Consecutive windows usually share an anchor,
   and each such *span* of windows becomes one row.
2. Spans with the same symbol and the same words are exact duplicates. A span whose symbol occurs
   nowhere else contains no repeated windows.
3. Individual windows are compared only where one symbol occurs in differing spans, e.g. at the
   boundaries of a shared passage.

Words are compared by 128-bit digests. Both comparisons are aggregations that emit what is *unique*,
so a passage with a billion copies is reduced by map-side aggregation and is never joined back.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import int_div
from tickloom.llm.batches import (
    Columns,
    add_columns,
    map_batches,
    materialize_and_free_shuffles,
    materialize_for_join,
    sanitized_text,
)
from tickloom.llm.matching import join_lookup
from tickloom.llm.recompression import MAX_WINDOW, select_anchors
from tickloom.llm.words import Words, from_raw_bytes, counts_to_offsets, concat_ranges
from tickloom.operators.lookup import LookupTable

# The text hash disambiguates rows with null or duplicate ids.
ROW_KEY_COLUMNS = ("id", "text_hash")
DIGEST_COLUMNS = ("digest_high", "digest_low")
FINGERPRINT_SCHEMA = (
    "digest_high long, digest_low long, id long, text_hash int, span long"
)
# A span of windows is packed into one integer: first word index * SPAN_BASE + window count.
SPAN_BASE = 2 * MAX_WINDOW
RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including those within one document, and all are detected on the
    original input. Whitespace is ignored when comparing and preserved between the remaining words.
    Adds the original ``n_words``, ``n_removed``, and the ``removed`` spans of 0-based word indexes.

    Null text stays null and has zero words; text shorter than a window is unchanged. Duplicate rows
    count as repeats of each other. Ids may be null. Result columns overwrite any of the same name.
    """
    # Pack the caller's other columns into one struct to avoid column name collisions.
    passthrough = (
        F.struct("*").withField("text", F.col("text").isNull()).alias("others")
    )
    keyed = docs.select(*_row_key(), sanitized_text(), passthrough)
    texts = keyed.drop("others")
    classified = _classify_spans(texts, window)
    unresolved = classified.filter(F.size("open") + F.size("open_repeated") > 0).drop(
        "unique"
    )
    resolved = _find_unique_windows(
        join_lookup(texts, unresolved, ROW_KEY_COLUMNS), window
    )
    spans = (
        classified.select(*ROW_KEY_COLUMNS, "unique")
        .union(resolved)
        .groupBy(*ROW_KEY_COLUMNS)
    )
    unique = spans.agg(F.flatten(F.collect_list("unique")).alias("unique"))
    joined = keyed.join(materialize_for_join(unique), list(ROW_KEY_COLUMNS), "left")
    deduped = add_columns(
        joined,
        lambda *batch: _remove_repeated_windows(*batch, window),
        ["text", "unique"],
        RESULT_SCHEMA,
    )
    result = F.col("others").withField(
        "text", F.when(~F.col("others.text"), F.col("text"))
    )
    for name in ("n_words", "n_removed", "removed"):
        result = result.withField(name, F.col(name))
    return deduped.select(result.alias("result")).select("result.*")


def _row_key() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return [doc_id.alias("id"), F.hash("text").alias("text_hash")]


def _any_location() -> list[Column]:
    """Return aggregates that select the row key and span of an arbitrary row in each group."""
    return [F.first(name).alias(name) for name in (*ROW_KEY_COLUMNS, "span")]


def _classify_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return each row's ``unique`` spans and the unresolved ones that need per-window checks."""
    schema = f"{FINGERPRINT_SCHEMA}, symbol long"
    fingerprints = map_batches(
        texts, lambda *batch: _fingerprint_spans(*batch, window), schema
    )
    is_repeated = (F.count("*") > 1).alias("is_repeated")
    distinct = materialize_and_free_shuffles(
        fingerprints.groupBy("symbol", *DIGEST_COLUMNS)
        .agg(is_repeated, *_any_location())
        .drop(*DIGEST_COLUMNS)
    )
    is_unresolved = ((F.count("*") > 1) & ~F.bool_and("is_repeated")).alias("is_open")
    shared_symbols = distinct.groupBy("symbol").agg(is_unresolved).filter("is_open")
    is_unresolved = F.col("is_open").isNotNull()
    is_repeated = F.col("is_repeated")
    conditions = {
        "unique": ~is_unresolved & ~is_repeated,
        "open": is_unresolved & ~is_repeated,
        "open_repeated": is_unresolved & is_repeated,
    }
    flagged = (
        LookupTable(shared_symbols, ["symbol"])
        .attach(distinct)
        .drop("symbol")
        .repartition(*ROW_KEY_COLUMNS)
    )
    aggs = [
        F.collect_list(F.when(conditions[name], F.col("span"))).alias(name)
        for name in conditions
    ]
    return materialize_and_free_shuffles(
        _unique_spans_to_boundaries(flagged.groupBy(*ROW_KEY_COLUMNS).agg(*aggs))
    )


def _find_unique_windows(unresolved_spans: DataFrame, window: int) -> DataFrame:
    """Return, per row, the windows in unresolved spans that occur exactly once."""
    schema = f"{FINGERPRINT_SCHEMA}, is_repeated boolean"
    fingerprints = map_batches(
        unresolved_spans, lambda *batch: _fingerprint_windows(*batch, window), schema
    )
    is_unique = ((F.count("*") == 1) & ~F.bool_or("is_repeated")).alias("is_unique")
    unique = (
        fingerprints.groupBy(*DIGEST_COLUMNS)
        .agg(is_unique, *_any_location())
        .filter("is_unique")
    )
    by_row = (
        unique.select(*ROW_KEY_COLUMNS, "span")
        .repartition(*ROW_KEY_COLUMNS)
        .groupBy(*ROW_KEY_COLUMNS)
    )
    return _unique_spans_to_boundaries(
        by_row.agg(F.collect_list("span").alias("unique"))
    )


def _unique_spans_to_boundaries(df: DataFrame) -> DataFrame:
    """Merge adjacent ``unique`` spans and replace them with their start and stop boundaries.

    Most texts reduce to a single span, regardless of length.
    """
    starts = F.transform("unique", lambda span: int_div(span, SPAN_BASE))
    stops = F.transform(
        "unique", lambda span: int_div(span, SPAN_BASE) + span % SPAN_BASE
    )
    boundaries = F.concat(
        F.array_except("starts", "stops"), F.array_except("stops", "starts")
    )
    with_bounds = df.withColumns({"starts": starts, "stops": stops})
    return with_bounds.withColumn("unique", boundaries).select(df.columns)


def _window_starts(words: Words, window: int) -> np.ndarray:
    return concat_ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))


def _first_word_offsets(lists: pa.Array, words: Words) -> np.ndarray:
    """Return the index of each text's first word, repeated for every element of its list."""
    return np.repeat(words.bounds[:-1], lists.value_lengths().fill_null(0).to_numpy())


def _expand_spans_to_windows(spans: pa.Array, words: Words) -> np.ndarray:
    """Expand each text's spans into the batch-relative start indexes of their windows."""
    starts, counts = np.divmod(spans.flatten().to_numpy(), SPAN_BASE)
    return concat_ranges(starts + _first_word_offsets(spans, words), counts)


def _compute_digests(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the 128-bit digest of each word range as two 64-bit halves."""
    view = memoryview(hashes)
    digest = xxhash.xxh3_128_digest
    digest_bytes = b"".join(
        [digest(view[a:b]) for a, b in zip(starts.tolist(), stops.tolist())]
    )
    return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2).T


def _location_columns(
    row_key: Columns, words: Words, starts: np.ndarray, counts: np.ndarray | int
) -> Columns:
    doc_indexes = np.searchsorted(words.bounds, starts, "right") - 1
    spans = (starts - words.bounds[doc_indexes]) * SPAN_BASE + counts
    return [*[column.take(doc_indexes) for column in row_key], spans]


def _fingerprint_spans(
    ids: pa.Array, text_hashes: pa.Array, texts: pa.Array, window: int
) -> Columns:
    """Return one fingerprint row per span of consecutive windows with the same anchor."""
    words = Words.of(texts)
    hashes = words.hashes()
    windows = _window_starts(words, window)
    # Texts can be concatenated for recompression: anchors never depend on words outside the window.
    anchors, keys = select_anchors(hashes, window)
    span_offsets = np.flatnonzero(np.diff(anchors[windows], prepend=-1))
    starts = windows[span_offsets]
    counts = np.diff(span_offsets, append=len(windows))
    return [
        *_compute_digests(hashes, starts, starts + counts + window - 1),
        *_location_columns([ids, text_hashes], words, starts, counts),
        keys[anchors[starts]].view(np.int64),
    ]


def _fingerprint_windows(
    ids: pa.Array,
    text_hashes: pa.Array,
    texts: pa.Array,
    singleton_spans: pa.Array,
    repeated_spans: pa.Array,
    window: int,
) -> Columns:
    """Return one fingerprint row per window in the given spans."""
    words = Words.of(texts)
    singleton_starts = _expand_spans_to_windows(singleton_spans, words)
    repeated_starts = _expand_spans_to_windows(repeated_spans, words)
    starts = np.concatenate([singleton_starts, repeated_starts])
    return [
        *_compute_digests(words.hashes(), starts, starts + window),
        *_location_columns([ids, text_hashes], words, starts, 1),
        np.arange(len(starts)) >= len(singleton_starts),
    ]


def _remove_repeated_windows(
    texts: pa.Array, unique_bounds: pa.Array, window: int
) -> Columns:
    """Remove the words, and trailing whitespace, of every window outside ``unique_bounds``."""
    words = Words.of(texts)
    boundaries = unique_bounds.flatten().to_numpy() + _first_word_offsets(
        unique_bounds, words
    )
    boundaries_crossed = np.cumsum(np.bincount(boundaries, minlength=len(words)))
    windows = _window_starts(words, window)
    repeated = windows[boundaries_crossed[windows] % 2 == 0]
    doc_indexes = np.searchsorted(words.bounds, repeated, "right") - 1
    is_boundary = np.ones(len(repeated) + 1, bool)
    is_boundary[1:-1] = (np.diff(repeated) > window) | (np.diff(doc_indexes) > 0)
    starts = repeated[is_boundary[:-1]]
    stops = repeated[is_boundary[1:]] + window
    doc_indexes = doc_indexes[is_boundary[:-1]]

    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[stops]
    n_bytes = np.minimum(next_word_starts, words.offsets[doc_indexes + 1]) - byte_starts
    span_offsets = np.searchsorted(doc_indexes, np.arange(len(texts) + 1))
    retained_bytes = np.delete(words.data, concat_ranges(byte_starts, n_bytes))
    spans = [
        (bound - words.bounds[doc_indexes]).astype(np.int32)
        for bound in (starts, stops)
    ]
    return [
        from_raw_bytes(
            retained_bytes, words.offsets - counts_to_offsets(n_bytes)[span_offsets]
        ),
        words.counts,
        np.diff(counts_to_offsets(stops - starts)[span_offsets]),
        pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(spans, ["start", "stop"])
        ),
    ]
