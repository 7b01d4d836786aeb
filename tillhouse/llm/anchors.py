"""Content-defined anchors for matching identical text windows without emitting one row per window.

A window's anchor is the substring whose prefix has the minimum hash, with ties broken by leftmost position (Schleimer,
Wilkerson and Aiken, "Winnowing", SIGMOD 2003). It depends only on the window's content, so identical windows have
identical anchors, and it rarely changes as the window slides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import TextBatch, lengths_to_offsets, mix64

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 32) - 1)
_WINDOWS_PER_CHUNK = 1 << 15


class AnchorSegments(NamedTuple):
    """Runs of consecutive windows sharing an anchor, with start offsets in ``[start, stop)`` of text index ``row``."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def find_anchor_segments(
    texts: TextBatch, window_bytes: int, anchor_bytes: int
) -> AnchorSegments:
    """Group all sliding windows into segments, each with its anchor's hash and occurrence count."""
    padded = texts.data + bytes(window_bytes + 8)
    ngrams = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    prefix_mask = np.uint64((1 << 8 * min(anchor_bytes, 8)) - 1)
    starts, anchor_offsets = _find_anchor_changes(
        ngrams, prefix_mask, texts.bounds, window_bytes - anchor_bytes + 1
    )

    rows = np.searchsorted(texts.bounds, starts, side="right") - 1
    stops = np.minimum(
        np.append(starts, len(texts.data))[1:],
        texts.bounds[rows + 1] - window_bytes + 1,
    )
    rows, anchor_offsets, starts, stops = (
        values[starts < stops] for values in (rows, anchor_offsets, starts, stops)
    )
    hashes = np.zeros(len(anchor_offsets), np.uint64)
    for offset in (*range(0, anchor_bytes - 8, 8), max(anchor_bytes - 8, 0)):
        hashes = mix64(hashes + (ngrams[anchor_offsets + offset] & prefix_mask))

    # Periodic text repeats the same anchor, so merge adjacent segments of a text that share an anchor hash.
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    run_lengths = np.diff(np.flatnonzero(is_boundary))
    first_idx = lengths_to_offsets(run_lengths)[:-1]
    text_offsets = texts.bounds[rows[first_idx]]
    return AnchorSegments(
        rows[first_idx],
        starts[first_idx] - text_offsets,
        stops[first_idx + run_lengths - 1] - text_offsets,
        hashes[first_idx],
        run_lengths,
    )


def _find_anchor_changes(
    ngrams: np.ndarray, prefix_mask: np.uint64, bounds: np.ndarray, num_candidates: int
) -> np.ndarray:
    """Return a 2 x N array of window offsets and anchor offsets for windows that start a text or change anchor."""
    changes = [np.empty((2, 0), np.int64)]
    prev_anchor_offset = -1
    total_bytes = int(bounds[-1])
    for chunk_start in range(0, total_bytes, _WINDOWS_PER_CHUNK):
        chunk_end = min(chunk_start + _WINDOWS_PER_CHUNK, total_bytes)
        keys = (
            ngrams[chunk_start : chunk_end + num_candidates - 1] & prefix_mask
        ) * _GOLDEN_RATIO & ~_POSITION_MASK
        keys |= np.arange(len(keys), dtype=np.uint64)
        span = 1
        while span < num_candidates:
            shift = min(span, num_candidates - span)
            keys = np.minimum(keys[:-shift], keys[shift:])
            span = span + shift
        anchor_offsets = (keys & _POSITION_MASK).view(np.int64) + chunk_start
        is_change = np.append(
            anchor_offsets[0] != prev_anchor_offset,
            anchor_offsets[1:] != anchor_offsets[:-1],
        )
        is_change[
            bounds[
                np.searchsorted(bounds, chunk_start) : np.searchsorted(
                    bounds, chunk_end
                )
            ]
            - chunk_start
        ] = True
        change_idx = np.flatnonzero(is_change)
        changes.append(np.stack([change_idx + chunk_start, anchor_offsets[change_idx]]))
        prev_anchor_offset = anchor_offsets[-1]
    return np.concatenate(changes, axis=1)
