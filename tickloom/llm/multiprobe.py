"""Multi-probe p-stable locality-sensitive hashing (LSH) for unit vectors.

Each table projects a vector onto a few Gaussian directions and quantizes each projection into
slots (Datar et al., 2004). A neighbour outside the query's bucket most likely lies across the slot
boundaries nearest the query, so those buckets are probed next, most likely first (Lv et al., 2007).
"""

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np

from tickloom.llm.words import mix64


def perturbations(n_projections: int) -> Iterator[tuple[int, ...]]:
    """Yield perturbation sets in order of expected squared distance, starting with the empty set.

    Each set lists the slot boundaries to cross, ranked by distance from the query. Boundaries
    ``j`` and ``2 * n_projections - 1 - j`` are opposite sides of the same slot.
    """
    n_boundaries = 2 * n_projections
    ranks = np.arange(1, n_projections + 1)
    near_costs = ranks * (ranks + 1) / (4 * (n_projections + 1) * (n_projections + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (n_projections + 1) + near_costs)[::-1]]
    ).tolist()
    yield ()
    heap = [(costs[0], (0,))]
    while heap:
        _, boundaries = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in boundaries for boundary in boundaries
        ):
            yield boundaries
        if (next_boundary := boundaries[-1] + 1) < n_boundaries:
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(
                    heap, (sum(costs[boundary] for boundary in successor), successor)
                )


class HashTables:
    """``n_tables`` LSH tables, each with ``n_projections`` projections and slots of ``width``."""

    def __init__(
        self,
        dimension: int,
        n_tables: int,
        n_projections: int,
        width: float,
        n_probes: int,
    ):
        rng = np.random.default_rng(0)
        self.n_tables = n_tables
        self.n_projections = n_projections
        self._directions = rng.normal(size=(n_tables, dimension, n_projections)) / width
        self._shifts = rng.random((n_tables, n_projections))
        self._weights = rng.integers(
            2**64, size=(n_tables, n_projections), dtype=np.uint64
        )
        probe_sequence = list(islice(perturbations(n_projections), n_probes))
        self._crossings = np.zeros((2 * n_projections, len(probe_sequence)), np.uint64)
        for probe, boundaries in enumerate(probe_sequence):
            self._crossings[list(boundaries), probe] = 1

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's bucket key in the given table."""
        return mix64(self._locate(unit_vectors, table)[0]).view(np.int64)

    def probes(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket keys to probe for each vector in the given table, most likely first."""
        hashes, fractions = self._locate(unit_vectors, table)
        boundary_order = np.argsort(np.hstack([fractions, 1 - fractions]), axis=1)
        hash_deltas = np.concatenate([-self._weights[table], self._weights[table]])[
            boundary_order
        ]
        return mix64(hashes[:, None] + hash_deltas @ self._crossings).view(np.int64)

    def _locate(
        self, unit_vectors: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's weighted sum of slot indices and fractional offset in each slot."""
        slots, fractions = np.divmod(
            unit_vectors @ self._directions[table] + self._shifts[table], 1
        )
        return (
            slots.astype(np.int64).view(np.uint64) @ self._weights[table] + table,
            fractions,
        )
