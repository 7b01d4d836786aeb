"""Suffix and longest common prefix (LCP) array construction by induced sorting in external memory.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A leftmost S-type
(LMS) suffix is smaller than both its neighbours in the text. Given the sorted LMS suffixes, an ascending pass induces
the L-type suffixes (those greater than their right neighbour), and a descending pass induces the S-type suffixes.
Each suffix popped from the priority queue pushes its predecessor in the text, as a tuple of its first symbol, its
position, and its LCP with the tuple ahead of it. The LMS suffixes themselves are sorted by assigning lexicographic
names to the LMS substrings and recursively sorting the suffixes of the reduced text.

The suffix array is never materialized. Tuples are buffered in disk-backed queues and processed in blocks, texts too
large for memory are memory-mapped, and the result is a stream of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import lengths_to_parent_indices, lengths_to_local_indices
from tillhouse.llm.spill import BandQueue, SpillWorkspace

# Suffix positions, and the LCP of each suffix with the previous one in the stream.
Block = tuple[np.ndarray, np.ndarray]

_UNKNOWN = -1
# Suffix kinds, in the order a pass visits them among suffixes with the same first symbol.
_QUEUED, _CHAINED, _SEED = range(3)
_BANDS, _SMALLEST_BAND = 24, 4096
_COMPARISON_CHUNK_SIZE = 1 << 18


@dataclass(frozen=True)
class _Level:
    """One recursion level. ``edges`` partition its alphabet into bands of one symbol or at most a block of suffixes."""

    text: np.ndarray
    edges: np.ndarray
    space: SpillWorkspace

    @property
    def dtype(self) -> type:
        return np.int32 if len(self.text) < 2**31 - 1 else np.int64


def sort_suffixes(
    text: np.ndarray, max_lcp: int, workspace: SpillWorkspace
) -> Iterator[Block]:
    """Yield the suffixes of a byte array in descending order, with LCP values capped at ``max_lcp``."""
    if len(text):
        counts = sum(
            np.bincount(text[i : i + workspace.block], minlength=256)
            for i in range(0, len(text), workspace.block)
        )
        ranks = np.arange(0, len(text), _band_size(len(text), workspace))
        yield from _sort(
            _Level(
                text,
                _edges(np.searchsorted(np.cumsum(counts), ranks, "right"), 256),
                workspace,
            ),
            max_lcp,
        )


def _sort(level: _Level, max_lcp: int) -> Iterator[Block]:
    lms_positions = level.space.concatenated(_find_lms_positions(level))
    seeds: Iterable[Block] = ()
    if len(lms_positions) > 1:
        # Each name in the reduced text covers at least two symbols, so the LCP cap can be halved.
        seeds = _map_to_lms_suffixes(
            level.text,
            lms_positions,
            _sort(_build_reduced_level(level, lms_positions), (max_lcp + 1) // 2),
            max_lcp,
        )
    yield from _induce(level, seeds, max_lcp)


def _band_size(text_length: int, workspace: SpillWorkspace) -> int:
    return min(max(text_length // _BANDS, _SMALLEST_BAND), workspace.block)


def _edges(samples: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return band boundaries that give each symbol sampled at evenly spaced ranks its own band."""
    return np.unique(np.concatenate([[0, alphabet_size], samples, samples + 1]))


def _find_lms_positions(level: _Level) -> Iterator[np.ndarray]:
    """Yield the LMS positions in text order, followed by the text length as a sentinel."""
    run_starts = np.empty(0, level.dtype)
    is_descent = np.empty(0, bool)
    for offset in range(0, len(level.text), level.space.block):
        chunk = level.text[offset : offset + level.space.block + 1]
        change_indices = np.flatnonzero(chunk[1:] != chunk[:-1])
        run_starts = np.concatenate(
            [run_starts[-1:], (change_indices + offset + 1).astype(level.dtype)]
        )
        is_descent = np.concatenate(
            [is_descent[-1:], (chunk[1:] < chunk[:-1])[change_indices]]
        )
        yield run_starts[:-1].compress(is_descent[:-1] & ~is_descent[1:])
    yield np.array([len(level.text)], level.dtype)


def _build_reduced_level(level: _Level, lms_positions: np.ndarray) -> _Level:
    """Build the reduced text of LMS substring names. Inducing from unsorted LMS suffixes sorts the LMS substrings."""
    text = level.text
    workspace = level.space
    num_lms = len(lms_positions) - 1
    ordinals = workspace.zeros(len(text), level.dtype)
    names = workspace.zeros(num_lms, level.dtype)

    def iter_seed_blocks() -> Iterator[Block]:
        for offset in range(0, num_lms, workspace.block):
            positions = lms_positions[offset : min(offset + workspace.block, num_lms)]
            ordinals[positions] = np.arange(offset, offset + len(positions)) + 1
            yield positions[_stable_argsort(text[positions])[::-1]], np.zeros_like(
                positions
            )

    samples = []
    num_unnamed = num_lms
    prev_name = num_lms
    prev_index = num_lms - 1
    for positions, _ in _induce(level, iter_seed_blocks(), 0):
        lms_indices = ordinals.take(positions)
        lms_indices = np.append(prev_index, lms_indices.compress(lms_indices > 0) - 1)
        if len(lms_indices) > 1:
            starts = lms_positions[lms_indices]
            lengths = lms_positions[lms_indices + 1] - starts + 1
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            differs = (
                _common_prefix_lengths(text, starts[1:], starts[:-1], limits)
                < lengths[1:]
            )
            ranks = num_unnamed - np.arange(1, len(lms_indices))
            names[lms_indices[1:]] = block_names = np.minimum.accumulate(
                np.where(differs, ranks, prev_name)
            )
            samples.append(
                block_names[
                    ranks[0]
                    % _band_size(num_lms, workspace) :: _band_size(num_lms, workspace)
                ].copy()
            )
            num_unnamed = ranks[-1]
            prev_name = block_names[-1]
            prev_index = lms_indices[-1]
    return _Level(names, _edges(np.concatenate(samples), num_lms), workspace)


def _map_to_lms_suffixes(
    text: np.ndarray,
    lms_positions: np.ndarray,
    reduced_blocks: Iterable[Block],
    max_lcp: int,
) -> Iterator[Block]:
    """Map reduced suffixes to LMS suffixes. Each LCP spans the common names and part of the first differing name."""
    prev_position = len(text)
    for ordinals, reduced_lcps in reduced_blocks:
        positions = lms_positions.take(ordinals)
        base_lcps = np.minimum(
            lms_positions.take(ordinals + reduced_lcps) - positions, max_lcp
        )
        neighbours = np.append(prev_position, positions[:-1])
        yield positions, base_lcps + _common_prefix_lengths(
            text, positions + base_lcps, neighbours + base_lcps, max_lcp - base_lcps
        )
        prev_position = positions[-1]


def _induce(
    level: _Level, lms_blocks: Iterable[Block], max_lcp: int
) -> Iterator[Block]:
    """Induce all suffixes from the LMS suffixes. Both input and output are in descending order."""
    ascending = _InductionPass(level, max_lcp, descending=False).run(lms_blocks)
    l_type_blocks = (
        (pos.compress(kinds != _SEED), lcps.compress(kinds != _SEED))
        for pos, lcps, kinds in ascending
    )
    for positions, lcps, _ in _InductionPass(level, max_lcp, descending=True).run(
        l_type_blocks
    ):
        yield positions, lcps


class _InductionPass:
    """One induced sorting pass. A descending pass runs as an ascending pass over the reversed alphabet."""

    def __init__(self, level: _Level, max_lcp: int, descending: bool):
        self._level = level
        self._longest = max_lcp
        self._descending = descending
        self._edges = level.edges[-1] - level.edges[::-1] if descending else level.edges
        self._queue, self._seeds = (
            BandQueue(self._edges, 3, level.dtype, level.space) for _ in range(2)
        )
        self._previous = len(level.text)

    def run(
        self, seeds: Iterable[Block]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (positions, LCPs, kinds) for the seeds, given in reverse order, merged with the induced suffixes."""
        with closing(self._queue), closing(self._seeds):
            for positions, lcps in seeds:
                tuples = self._tuples(positions[::-1])
                tuples[2, 1:] = lcps[:0:-1]
                self._seeds.push_front(tuples)
            if not self._descending:
                self._queue.push(self._tuples(np.array([len(self._level.text) - 1])))
            for band, band_end in enumerate(self._edges[1:].tolist()):
                while self._queue.has(band) or self._seeds.has(band):
                    (symbols, positions, lcps), kinds, predecessor_chained = (
                        self._next_block(band, band_end)
                    )
                    if self._longest:
                        self._complete(symbols, positions, lcps, kinds)
                    self._push_predecessors(
                        symbols, positions, lcps, kinds, predecessor_chained
                    )
                    yield positions, lcps, kinds

    def _symbols(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._level.text.take(positions).astype(self._level.dtype, copy=False)
        return int(self._edges[-1]) - 1 - symbols if self._descending else symbols

    def _tuples(self, positions: np.ndarray) -> np.ndarray:
        tuples = np.empty((3, len(positions)), self._level.dtype)
        tuples[0], tuples[1], tuples[2] = self._symbols(positions), positions, _UNKNOWN
        return tuples

    def _inducing(
        self, symbols: np.ndarray, positions: np.ndarray, kinds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol preceding each suffix, and whether this pass induces the suffix that starts there."""
        prev_symbols = self._symbols(positions - 1)
        return prev_symbols, (prev_symbols >= symbols + (kinds == _SEED)) & (
            positions > 0
        )

    def _next_block(
        self, band: int, band_end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the next sorted tuples, their kinds, and whether each one's predecessor is already in the block.

        Suffixes that the block would induce into its own band are chained directly and bypass the queue, so neither
        a large alphabet nor a long run of one symbol costs one iteration per suffix.
        """
        block_size = self._level.space.block
        if band_end - self._edges[band] > 1:
            queued = self._queue.pop(band, math.inf)
            seeds = self._seeds.pop(band, math.inf)
            max_depth = block_size
        else:
            queued = self._queue.pop(band, block_size)
            seeds = self._seeds.pop(band, 0 if queued.size else block_size)
            max_depth = (
                block_size // queued.shape[1]
                if queued.size and not self._queue.has(band)
                else 0
            )
        tuples = np.concatenate([queued, seeds], axis=1)
        num_queued = queued.shape[1]
        kinds = np.repeat(np.int8([_QUEUED, _SEED]), [num_queued, seeds.shape[1]])
        predecessor_chained = np.zeros(len(kinds), bool)
        if max_depth:
            prev_symbols, induces = self._inducing(tuples[0], tuples[1], kinds)
            predecessor_chained = induces & (prev_symbols < band_end)
        if predecessor_chained.any():
            positions, chain_continues = self._chains(
                tuples[1],
                np.flatnonzero(predecessor_chained),
                num_queued,
                band_end,
                max_depth,
            )
            tuples = np.concatenate([queued, self._tuples(positions), seeds], axis=1)
            kinds = np.repeat(
                np.int8([_QUEUED, _CHAINED, _SEED]),
                [num_queued, len(positions), seeds.shape[1]],
            )
            predecessor_chained = np.concatenate(
                [
                    predecessor_chained[:num_queued],
                    chain_continues,
                    predecessor_chained[num_queued:],
                ]
            )
        if band_end - self._edges[band] == 1:
            return tuples, kinds, predecessor_chained
        order = _stable_argsort(tuples[0])
        return tuples.take(order, axis=1), kinds[order], predecessor_chained[order]

    def _chains(
        self,
        positions: np.ndarray,
        roots: np.ndarray,
        num_queued: int,
        band_end: int,
        max_depth: int,
    ) -> Block:
        """Return the sorted suffixes that the roots induce within the band, and whether each one's chain continues."""
        starts = positions[roots]

        def stays_in_band(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
            prev_symbols = self._symbols(starts[rows] - steps - 1)
            return (prev_symbols >= self._symbols(starts[rows] - steps)) & (
                prev_symbols < band_end
            )

        lengths = _count_while(stays_in_band, np.minimum(starts, max_depth))
        chain_ids = lengths_to_parent_indices(lengths + 1)
        offsets = lengths_to_local_indices(lengths + 1)
        chain_positions = starts[chain_ids] - offsets
        # Rank by symbol and kind, breaking ties by the next suffix towards the root, using prefix doubling.
        tie_breakers = np.where(
            offsets > 0, num_queued, (roots + (roots >= num_queued))[chain_ids]
        )
        keys = (
            self._symbols(chain_positions).astype(np.int64) * (len(positions) + 1)
            + tie_breakers
        )
        stride = 1
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            if len(unique_keys) == len(keys):
                break
            keys = (
                ranks * len(ranks)
                + ranks[np.arange(len(ranks)) - np.minimum(offsets, stride)]
            )
            stride = 2 * stride
        order = np.empty_like(ranks)
        order[ranks] = np.arange(len(ranks))
        order = order[offsets[order] > 0]
        return chain_positions[order], (offsets < lengths[chain_ids])[order]

    def _complete(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray,
        kinds: np.ndarray,
    ) -> None:
        """Fill in the LCP values at boundaries, where a tuple's neighbour is not the one it was queued behind."""
        lcps[np.flatnonzero(kinds[1:] != kinds[:-1]) + 1] = lcps[0] = _UNKNOWN
        lcps[1:] *= symbols[1:] == symbols[:-1]
        boundaries = np.flatnonzero(lcps == _UNKNOWN)
        neighbours = np.append(self._previous, positions[boundaries[1:] - 1])
        lcps[boundaries] = _common_prefix_lengths(
            self._level.text, positions[boundaries], neighbours, self._longest
        )
        self._previous = positions[-1]

    def _push_predecessors(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lcps: np.ndarray,
        kinds: np.ndarray,
        predecessor_chained: np.ndarray,
    ) -> None:
        """Enqueue induced predecessors. For equal first symbols, LCP is 1 + the range minimum between their sources."""
        prev_symbols, induces = self._inducing(symbols, positions, kinds)
        sources = np.flatnonzero(induces & ~predecessor_chained)
        if not len(sources):
            return
        sources = sources[_stable_argsort(prev_symbols[sources])]
        tuples = np.empty((3, len(sources)), self._level.dtype)
        tuples[0], tuples[1], tuples[2] = (
            prev_symbols[sources],
            positions[sources] - 1,
            _UNKNOWN,
        )
        if self._longest and len(
            pairs := np.flatnonzero(tuples[0, 1:] == tuples[0, :-1])
        ):
            min_lcps = _range_minima(
                lcps.astype(np.min_scalar_type(self._longest)),
                sources[pairs],
                sources[pairs + 1],
            )
            tuples[2][pairs + 1] = np.minimum(min_lcps, self._longest - 1) + 1
        self._queue.push(tuples)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable argsort efficiently for any key range, since NumPy uses radix sort only up to 16 bits."""
    keys = keys - keys.min()
    max_key = int(keys.max())
    index_bits = len(keys).bit_length()
    if max_key < 1 << 16:
        return np.argsort(keys.astype(np.min_scalar_type(max_key)), kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def _range_minima(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over the intervals (left, right] using a sparse table."""
    powers = np.frexp(right - left)[1].astype(np.int64) - 1
    table = np.empty((powers.max() + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(len(table) - 1):
        np.minimum(
            table[power, : -(1 << power)],
            table[power, 1 << power :],
            out=table[power + 1, : -(1 << power)],
        )
    row_offsets = powers * len(values) + 1
    return np.minimum(
        table.take(row_offsets + left), table.take(row_offsets + right - (1 << powers))
    )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
) -> np.ndarray:
    """Return the LCP of the suffixes at each pair of positions, capped at ``limits``."""
    return _count_while(
        lambda rows, steps: text.take(left[rows] + steps)
        == text.take(right[rows] + steps),
        np.minimum(limits, len(text) - np.maximum(left, right)),
    )


def _count_while(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """For each row, count the consecutive steps 0, 1, ... below its limit that satisfy ``predicate``."""
    counts = np.zeros(len(limits), limits.dtype)
    rows, step = np.flatnonzero(limits > 0), 0
    while len(rows):
        # Most rows fail early, so start with single steps and check the remaining rows in growing windows.
        if step < 4:
            rows = rows.compress(predicate(rows, step))
            counts[rows] = step = step + 1
        else:
            width = min(3 * step, max(_COMPARISON_CHUNK_SIZE // len(rows), 1))
            passed = predicate(
                rows[:, None],
                np.minimum(np.arange(step, step + width), limits[rows, None] - 1),
            )
            all_passed = passed.all(axis=1)
            counts[rows] = np.minimum(
                step + np.where(all_passed, width, passed.argmin(axis=1)), limits[rows]
            )
            rows = rows.compress(all_passed)
            step = step + width
        rows = rows.compress(limits[rows] > step)
    return counts
