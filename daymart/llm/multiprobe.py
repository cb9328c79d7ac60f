"""Multi-probe LSH with 2-stable projections (Datar et al., 2004; Lv et al., 2007).

Each hash table quantises several Gaussian projections into slots, and a vector's slots together
identify its bucket. A near neighbour outside the query's bucket is most likely in an adjacent slot
along the projections where the query is close to a slot boundary. Probing those buckets as well
achieves the same recall with far fewer tables.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from daymart.llm.arrays import random_uint64, concat_ranges, run_offsets


@dataclass(frozen=True)
class HashFamily:
    """LSH parameters from which every task derives identical hash functions."""

    dimensions: int
    slot_width: float
    probes: int
    tables: int = 16
    projections: int = 10

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors to positions in slot units, with shape (vectors, tables, projections)."""
        rng = np.random.RandomState(0)
        n_directions = self.tables * self.projections
        directions = rng.standard_normal((self.dimensions, n_directions))
        positions = vectors @ directions / self.slot_width + rng.random_sample(
            n_directions
        )
        return positions.reshape(len(vectors), self.tables, self.projections)


class HashTables:
    """LSH index that buckets vectors in every table of a hash family."""

    def __init__(self, family: HashFamily, vectors: np.ndarray) -> None:
        self.family, self.count = family, len(vectors)
        coefficients = random_uint64(family.tables * (family.projections + 1), 3).view(
            np.int64
        )
        coefficients = coefficients.reshape(family.tables, -1)
        self._table_keys = coefficients[:, 0]
        self._slot_keys = coefficients[:, 1:]
        self._perturbations = perturbation_order(family.projections, family.probes)

        keys = self._keys(family.project(vectors)).ravel()
        order = np.argsort(keys)
        self._members = order // family.tables
        self._offsets = run_offsets(keys[order])
        self._buckets = keys[order[self._offsets[:-1]]]

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, yield the distinct vector indices in its probed buckets across all tables."""
        key_steps = np.hstack([-self._slot_keys, self._slot_keys])
        for positions in self.family.project(queries):
            slot_fractions = positions % 1
            boundary_order = np.argsort(
                np.hstack([slot_fractions, 1 - slot_fractions]), axis=1
            )
            key_deltas = (
                self._perturbations
                @ np.take_along_axis(key_steps, boundary_order, axis=1).T
            )
            probe_keys = np.sort((self._keys(positions) + key_deltas).ravel())
            bucket_ids = np.searchsorted(self._buckets, probe_keys)
            bucket_ids = bucket_ids[
                self._buckets.take(bucket_ids, mode="clip") == probe_keys
            ]
            starts = self._offsets[bucket_ids]
            is_candidate = np.zeros(self.count, bool)
            is_candidate[
                self._members[
                    concat_ranges(starts, self._offsets[bucket_ids + 1] - starts)
                ]
            ] = True
            yield np.flatnonzero(is_candidate)

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        """Compute bucket keys. They are linear in the slots, so an adjacent key takes one addition."""
        slots = np.floor(positions).astype(np.int64)
        return self._table_keys + (slots * self._slot_keys).sum(axis=-1)


def perturbation_order(projections: int, probes: int) -> np.ndarray:
    """Return perturbation sets as rows of a 0/1 matrix, most likely to find a neighbour first.

    Columns are a query's slot boundaries from nearest to farthest, and 1 marks a boundary to cross.
    A set's score is the sum of the expected squared distances to its boundaries. No set includes
    both boundaries of the same projection.
    """
    n_boundaries = 2 * projections
    rank = np.arange(1, projections + 1)
    near_scores = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    scores = np.concatenate(
        [near_scores, (1 - rank / (projections + 1) + near_scores)[::-1]]
    ).tolist()

    perturbations, heap = [()], [(scores[0], (0,))]
    while heap and len(perturbations) < probes:
        score, boundaries = heapq.heappop(heap)
        if all(
            n_boundaries - 1 - boundary not in boundaries for boundary in boundaries
        ):
            perturbations.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < n_boundaries:
            expanded_score = score + scores[next_boundary]
            heapq.heappush(heap, (expanded_score, (*boundaries, next_boundary)))
            heapq.heappush(
                heap,
                (
                    expanded_score - scores[boundaries[-1]],
                    (*boundaries[:-1], next_boundary),
                ),
            )

    matrix = np.zeros((len(perturbations), n_boundaries), np.int64)
    for row, boundaries in enumerate(perturbations):
        matrix[row, list(boundaries)] = 1
    return matrix
