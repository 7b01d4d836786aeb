"""Find passages duplicated verbatim across documents. Length is measured in words, so word length does not affect recall.

1. Each word window has an anchor derived only from its words. Adjacent windows with the same anchor form a segment.
2. If an anchor occurs in only one document, so do its windows.
3. If all segments of an anchor are identical, as they are inside a long copied passage, all their windows are shared.
4. For the remaining anchors, windows are collected into one row per anchor and compared. A skewed anchor has too many
   windows to fit in one row, so they are exploded and counted with a distributed aggregation instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.llm.anchors import find_anchor_segments
from tillhouse.llm.arrays import (
    WHITE_SPACE,
    TextBatch,
    lengths_to_offsets,
    to_list_array,
    flat_lists,
    mix64,
    lengths_to_parent_indices,
    lengths_to_local_indices,
)
from tillhouse.llm.repeated_spans import row_id
from tillhouse.llm.tasks import prepare_tasks, rebatch_by_bytes, materialize_step
from tillhouse.operators.grouping import with_group_aggregates
from tillhouse.sources.scratch import scratch_space

_HASH_BASE = 0x9E3779B97F4A7C15
_IS_WORD_BYTE = bytes(code not in WHITE_SPACE for code in range(256))
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def find_shared_passages(
    docs: DataFrame, window: int = 51, skew_threshold: int = 1 << 17
) -> DataFrame:
    """Return the maximal word ranges (id, start, stop) covered by ``window``-word sequences that occur in another row.

    ``id`` is the document's ``row_id``. Words are split on whitespace, ASCII-lowercased and indexed from 0.
    Repetition within a single text does not count as shared. Each row is a separate text, so duplicate rows match each
    other; their ranges are returned once. Null texts, empty texts and texts shorter than a window produce no ranges.
    Anchors with more than ``skew_threshold`` windows are treated as skewed, which does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    prepare_tasks(docs.sparkSession)
    texts = docs.select(row_id().alias("id"), "text")
    aggregates = {
        "alike": "min(digest) = max(digest)",
        "crowded": f"sum(stop - start) > {skew_threshold:d}",
    }
    with scratch_space(docs.sparkSession) as scratch:
        segments = materialize_step(
            _filter_shared_keys(
                materialize_step(_build_segments(texts, window), scratch), **aggregates
            ),
            scratch,
        )
        differing = materialize_step(
            _with_window_hashes(texts, segments.filter("NOT alike"), window), scratch
        )
        identical = segments.filter("alike").select("id", "start", "stop")
        shared = identical.union(
            _match_windows_by_anchor(differing.filter("NOT crowded"))
        ).union(_match_windows_by_count(differing.filter("crowded")))
        return materialize_step(_merge_window_ranges(shared, window))


def _filter_shared_keys(occurrences: DataFrame, **aggregates: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one text and add the given per-key aggregates."""
    counted = with_group_aggregates(
        occurrences,
        ["key"],
        {"texts": "count_if(is_first)", **aggregates},
        spread_by=["id", "start"],
        having="texts > 1",
    )
    return counted.filter("texts > 1").select("id", "start", "stop", "key", *aggregates)


def _build_segments(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into segments, each with its anchor as ``key`` and a ``digest`` of all its words."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_bytes(batches):
            word_hashes, bounds = _hash_words(TextBatch.of(table["text"]))
            # One byte per word is enough here: anchor collisions only add more windows to compare.
            fingerprints = TextBatch(word_hashes.astype(np.uint8).tobytes(), bounds)
            row_indices, start, stop, anchor, _ = find_anchor_segments(
                fingerprints, window, max(window // 3, 1)
            )
            digest = _hash_ranges(
                word_hashes,
                bounds[row_indices] + start,
                bounds[row_indices] + stop + window - 1,
            )
            ids = table["id"].combine_chunks().take(row_indices)
            columns = [
                ids,
                start,
                stop,
                anchor.view(np.int64),
                _is_first_occurrence(anchor.view(np.int64), row_indices),
                digest,
            ]
            yield pa.record_batch(
                columns, ["id", "start", "stop", "key", "is_first", "digest"]
            )

    schema = "id binary, start bigint, stop bigint, key bigint, is_first boolean, digest bigint"
    return texts.mapInArrow(extract_segments, schema)


def _with_window_hashes(
    texts: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Return segments with their window ``hashes`` and a ``firsts`` mask of each hash's first occurrence per text."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_bytes(batches):
            (word_hashes, bounds), segment_lists = (
                _hash_words(TextBatch.of(table["text"])),
                table["own"].combine_chunks(),
            )
            start, stop, key, is_skewed = (
                field.to_numpy(False) for field in segment_lists.flatten().flatten()
            )
            row_indices, sizes = (
                lengths_to_parent_indices(segment_lists.value_lengths().to_numpy()),
                stop - start,
            )
            window_starts = np.repeat(
                bounds[row_indices] + start, sizes
            ) + lengths_to_local_indices(sizes)
            hashes = _hash_ranges(word_hashes, window_starts, window_starts + window)
            list_columns = (
                to_list_array(values, lengths_to_offsets(sizes))
                for values in (
                    hashes,
                    _is_first_occurrence(hashes, np.repeat(row_indices, sizes)),
                )
            )
            columns = [
                table["id"].combine_chunks().take(row_indices),
                start,
                key,
                is_skewed,
                *list_columns,
            ]
            yield pa.record_batch(
                columns, ["id", "start", "key", "crowded", "hashes", "firsts"]
            )

    segments_by_text = segments.groupBy("id").agg(
        *alias_expressions(own="collect_set(struct(start, stop, key, crowded))")
    )
    schema = "id binary, start bigint, key bigint, crowded boolean, hashes array<bigint>, firsts array<boolean>"
    return texts.join(segments_by_text, "id").mapInArrow(hash_windows, schema)


def _match_windows_by_anchor(segments: DataFrame) -> DataFrame:
    """Find runs (id, start, stop) of shared windows by collecting each anchor's windows into one row."""

    def match_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, *list_columns = batch["members"].flatten().flatten()
            (hashes, bounds), (is_first, _) = map(flat_lists, list_columns)
            hash_indices = np.unique(hashes, return_inverse=True)[1]
            run_starts, run_stops = _find_runs(
                np.bincount(hash_indices, is_first)[hash_indices] > 1, bounds
            )
            segment_indices = np.searchsorted(bounds, run_starts, side="right") - 1
            shift = starts.to_numpy()[segment_indices] - bounds[segment_indices]
            yield pa.record_batch(
                [ids.take(segment_indices), run_starts + shift, run_stops + shift],
                ["id", "start", "stop"],
            )

    by_anchor = segments.repartition("key").groupBy("key")
    collected = by_anchor.agg(
        *alias_expressions(members="collect_list(struct(id, start, hashes, firsts))")
    )
    return collected.mapInArrow(match_windows, "id binary, start bigint, stop bigint")


def _match_windows_by_count(segments: DataFrame) -> DataFrame:
    """Find shared windows (id, start, stop) by exploding to one row per window and counting texts per hash."""
    windows = segments.selectExpr(
        "id", "start", "posexplode(arrays_zip(hashes, firsts)) AS (at, own)"
    ).selectExpr(
        "id",
        "start + at AS start",
        "start + at + 1 AS stop",
        "own.hashes AS key",
        "own.firsts AS is_first",
    )
    return _filter_shared_keys(windows).drop("key")


def _merge_window_ranges(runs: DataFrame, window: int) -> DataFrame:
    """Convert runs of windows to word ranges and merge adjacent or overlapping ranges."""
    over_clause = "OVER (PARTITION BY id ORDER BY start)"
    ranges = runs.selectExpr("id", "start", f"stop + {window - 1:d} AS stop")
    flagged_ranges = with_sql_columns(
        ranges, opens=f"start > lag(stop, 1, -1) {over_clause}"
    )
    passages = with_sql_columns(
        flagged_ranges, passage=f"count_if(opens) {over_clause}"
    ).groupBy("id", "passage")
    return passages.agg(*alias_expressions(start="min(start)", stop="max(stop)")).drop(
        "passage"
    )


def _hash_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and each text's offset into them. Words are read in place, eight bytes at a time."""
    starts, stops = _find_runs(
        np.frombuffer(texts.data.translate(_IS_WORD_BYTE), bool), texts.bounds
    )
    byte_ngrams = np.ndarray(
        len(texts.data) + 1, "<u8", texts.data.lower() + bytes(8), strides=1
    )
    sizes = stops - starts
    hashes = mix64(
        byte_ngrams[starts] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip")
    ) + sizes.view(np.uint64)
    long_words = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    offsets = 8 * lengths_to_local_indices(extra_chunks) + 8
    chunk_hashes = mix64(
        byte_ngrams[starts[word_indices] + offsets]
        & _BYTE_PREFIX_MASKS.take(sizes[word_indices] - offsets, mode="clip")
    )
    np.add.at(hashes, word_indices, mix64(chunk_hashes + offsets.view(np.uint64)))
    return mix64(hashes), np.searchsorted(starts, texts.bounds)


def _hash_ranges(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a position-independent polynomial hash of the words in each range."""
    factors = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    powers, inverse_powers = (
        np.cumprod(np.full(len(word_hashes), factor, np.uint64)) for factor in factors
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(word_hashes * powers))
    return ((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def _is_first_occurrence(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each hash in each row, so that summing the flags gives its document frequency."""
    is_first = np.zeros(len(hashes), bool)
    is_first[np.unique(hashes + row_indices, return_index=True)[1]] = True
    return is_first


def _find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of True in ``mask``, splitting runs at ``bounds``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )
