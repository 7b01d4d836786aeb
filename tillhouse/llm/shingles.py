"""Word shingle sets, with MinHash signatures and exact Jaccard comparison within a bounded block of documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from tillhouse.llm.arrays import (
    TextBatch,
    lengths_to_offsets,
    mix64,
    lengths_to_parent_indices,
)

_CELLS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text as sorted 64-bit hashes: set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, width: int) -> ShingleSets:
        """Build shingles of ``width`` words. A shorter text with at least one word produces a single shingle."""
        words = texts.words()
        # Zero padding after each text keeps shingles from spanning texts and completes the shingle of a short text.
        padded = np.zeros(len(words.starts) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.starts)) + width * words.owners] = words.hashes()
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            rolling_hashes = mix64(rolling_hashes + padded[offset : offset - width])
        starts = (words.bounds[:-1] + width * np.arange(len(texts))).tolist()
        sizes = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = np.concatenate(
            [
                np.sort(rolling_hashes[start : start + size])
                for start, size in zip(starts, sizes.tolist())
            ]
        )
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[lengths_to_offsets(sizes)] = True
        return cls(
            hashes[is_first[:-1]],
            lengths_to_offsets(is_first)[lengths_to_offsets(sizes)],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> list[bytes | None]:
        """Return a 128-bit hash of each set, or None for an empty set."""
        sets = np.split(self.hashes, self.bounds[1:-1])
        return [
            xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
            for shingles in sets
        ]

    def minwise(self, num_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature, keeping 16 bits of the minimum under each permutation.

        Two signatures match at a given position with probability equal to the Jaccard similarity of their sets.
        """
        non_empty = np.flatnonzero(self.sizes)
        starts = self.bounds[non_empty]
        shingles = self.hashes.astype(np.uint32)
        signatures = np.zeros((num_permutations, len(self.sizes)), np.uint32)
        permuted = np.empty_like(shingles)
        for i, factor in enumerate(
            mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        ):
            signatures[i, non_empty] = np.minimum.reduceat(
                np.multiply(shingles, factor, out=permuted), starts
            )
        return signatures.T.astype(np.int16, order="C")

    def similar(self, threshold_percent: int) -> np.ndarray:
        """Return a boolean matrix of the pairs whose Jaccard similarity is nonzero and at least ``threshold_percent``."""
        order = np.argsort(self.hashes)
        adjacent_equal = np.diff(self.hashes[order]) == 0
        equals_prev = np.append(False, adjacent_equal)
        equals_next = np.append(adjacent_equal, False)
        is_shared = (equals_prev | equals_next)[: len(order)]
        rows = lengths_to_parent_indices(self.sizes)[order[is_shared]]
        columns = np.cumsum(~equals_prev[: len(order)][is_shared]) - 1

        # Only shingles in multiple sets matter. Their incidence matrix times its transpose gives the intersection sizes.
        num_sets = len(self.sizes)
        num_shared = int(columns.max(initial=-1)) + 1
        intersections = np.zeros((num_sets, num_sets), np.int64)
        chunk_size = max(_CELLS_PER_CHUNK // num_sets, 1)
        for start in range(0, num_shared, chunk_size):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            incidence = np.zeros(
                (num_sets, min(chunk_size, num_shared - start)), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        return (intersections > 0) & (
            100 * intersections
            >= threshold_percent * (self.sizes[:, None] + self.sizes - intersections)
        )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
