"""Exact k-nearest-neighbour search by Euclidean distance for low-dimensional points.

A k-d tree built from a sample partitions the points into leaves of similar size, identified by the
``box`` column. Each query first searches its own leaf to get an upper bound on the neighbour
distance, then searches the other leaves within that radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ranking import top_k
from tickloom.operators.tiling import with_tiles
from tickloom.session import materialize

POINTS_PER_LEAF = 2_000
SAMPLES_PER_LEAF = 16
# Caps the sample size. Beyond this limit, leaves grow and are searched in multiple tiles.
MAX_LEAVES = 2**16
QUERY_BATCH_SIZE = 64
NEIGHBOUR_SCHEMA = "id long, neighbour long, distance double"


class _Cut(NamedTuple):
    """A k-d tree node that splits ``axis`` at ``edge``. An integer child is a leaf id."""

    axis: int
    edge: float
    below: "_Cut | int"
    above: "_Cut | int"


def find_nearest_neighbours(
    queries: DataFrame, points: DataFrame, k: int, box_points: int = POINTS_PER_LEAF
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query.

    Returns the query ``id``, ``neighbour``, ``distance`` and 1-based rank (``place``). Both inputs
    need a unique ``id`` and a ``point`` array of finite doubles. Ties are broken by lowest id, so
    only the first ``k`` of any duplicate points need to be searched.
    """
    points = materialize(
        top_k(points.select("id", "point"), ["point"], ["id"], k).drop("place")
    )
    n_leaves = min(1 + points.count() // box_points, MAX_LEAVES)
    sample = (
        points.orderBy(F.xxhash64("id")).limit(n_leaves * SAMPLES_PER_LEAF).toArrow()
    )
    tree = _build_kd_tree(_to_matrix(sample["point"]), 0) if len(sample) else 0
    leaf_id = F.array_max(_leaves_within_radius(tree, F.lit(0.0))).alias("box")
    indexed_points = materialize(
        points.select("id", "point", leaf_id, F.lit(False).alias("is_query"))
    )

    def search_leaves(leaf_queries: DataFrame) -> DataFrame:
        combined = indexed_points.union(
            leaf_queries.select("id", "point", "box", F.lit(True))
        )
        tiles = with_tiles(
            combined, "box", F.col("is_query"), "id", F.lit(0.5 / box_points)
        )
        return tiles.groupBy("box", "tile").applyInArrow(
            lambda tile: _search_tile(tile, k), NEIGHBOUR_SCHEMA
        )

    def select_nearest(candidates: DataFrame) -> DataFrame:
        return top_k(candidates, ["id"], ["distance", "neighbour"], k)

    indexed_queries = materialize(queries.select("id", "point", leaf_id))
    initial_matches = materialize(select_nearest(search_leaves(indexed_queries)))
    bounded = indexed_queries.join(
        initial_matches.filter(F.col("place") == k), "id", "left"
    )
    nearby_leaves = _leaves_within_radius(tree, F.coalesce("distance", F.lit(np.inf)))
    other_leaves = bounded.select(
        "id", "point", F.array_remove(nearby_leaves, F.col("box")).alias("boxes")
    )
    other_matches = search_leaves(
        materialize(other_leaves.select("id", "point", F.explode("boxes").alias("box")))
    )
    return select_nearest(initial_matches.drop("place").union(other_matches))


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)


def _build_kd_tree(sample: np.ndarray, start_id: int) -> _Cut | int:
    """Recursively bisect the sample on its axis of greatest spread, with leaf ids from ``start_id``."""
    if len(sample) <= SAMPLES_PER_LEAF or not np.ptp(sample, axis=0).any():
        return start_id
    axis = int(np.abs(sample - np.median(sample, axis=0)).sum(axis=0).argmax())
    values, n_below = np.unique(np.sort(sample[:, axis]), return_index=True)
    threshold = values[1 + np.abs(2 * n_below[1:] - len(sample)).argmin()]
    below = sample[sample[:, axis] < threshold]
    above = sample[sample[:, axis] >= threshold]
    return _Cut(
        axis,
        threshold,
        _build_kd_tree(below, start_id),
        _build_kd_tree(above, start_id + len(below)),
    )


def _leaves_within_radius(tree: _Cut | int, radius: Column) -> Column:
    """Return the ids of the leaves within ``radius`` of each ``point``.

    With a radius of 0, the last id is the leaf that contains the point.
    """

    @F.arrow_udf("array<long>")
    def find_leaves(points: pa.Array, radii: pa.Array) -> pa.Array:
        centres = _to_matrix(points)
        max_distances = radii.to_numpy()

        def traverse(
            node: _Cut | int, rows: np.ndarray, axis_distances: np.ndarray
        ) -> Iterator[np.ndarray]:
            if isinstance(node, int):
                yield np.stack([rows, np.full(len(rows), node)])
                return
            signed_distance = centres[rows, node.axis] - node.edge
            for child, distance in (
                (node.below, signed_distance),
                (node.above, -signed_distance),
            ):
                child_distances = axis_distances.copy()
                child_distances[:, node.axis] = np.maximum(
                    axis_distances[:, node.axis], distance
                )
                if (
                    in_radius := np.sqrt((child_distances**2).sum(axis=1))
                    <= max_distances[rows]
                ).any():
                    yield from traverse(
                        child, rows[in_radius], child_distances[in_radius]
                    )

        matches = traverse(tree, np.arange(len(centres)), np.zeros_like(centres))
        rows, leaf_ids = np.hstack(list(matches))
        offsets = np.append(0, np.bincount(rows, minlength=len(centres)).cumsum())
        return pa.ListArray.from_arrays(
            offsets, leaf_ids[np.argsort(rows, kind="stable")]
        )

    return find_leaves("point", radius)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    query_table = tile.filter(pc.field("is_query"))
    point_table = tile.filter(~pc.field("is_query")).sort_by("id")
    queries = _to_matrix(query_table["point"])
    points = _to_matrix(point_table["point"])
    matches = []
    for offset in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries[offset : offset + QUERY_BATCH_SIZE]
        distances = np.sqrt(
            sum((a[:, None] - b) ** 2 for a, b in zip(batch.T, points.T))
        )
        for _ in range(min(k, len(points))):
            rows = np.arange(len(batch))
            nearest = distances.argmin(axis=1)
            matches.append((offset + rows, nearest, distances[rows, nearest]))
            distances[rows, nearest] = np.inf
    rows, nearest, distance = map(np.concatenate, zip(*matches))
    ids = {
        "id": query_table["id"].take(rows),
        "neighbour": point_table["id"].take(nearest),
    }
    return pa.table(ids | {"distance": distance})
