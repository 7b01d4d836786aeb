"""Exact substring deduplication across a corpus, using suffix arrays over shards built by Spark.

A single suffix array cannot span a cluster, so the corpus is partitioned to co-locate identical windows in one shard:

1. Each window has an anchor that depends only on its bytes. A window whose anchor occurs once is unique.
2. Each repeated anchor is assigned a bucket (the ``home`` column), chosen from the locations where it occurs. Adjacent
   windows in the same bucket are merged into a chunk, so a long duplicated passage is not split.
3. Identical chunks are counted before the shuffle, and at most two copies of each are kept.
4. Chunks from many buckets form a shard. External induced sorting streams its suffixes in order, and adjacent suffixes
   with a common prefix of at least one window are repeats.

The anchor of a very common phrase is a hot key that would skew its bucket, so its chunks are salted across several.
Each salted bucket finds its local repeats and forwards one copy of every distinct window. A second pass over those
windows, with the whole window as the anchor, finds the repeats across buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    md5,
    struct,
    unhex,
    when,
)

from tillhouse.functions.sql import with_sql_columns, alias_expressions
from tillhouse.llm.anchors import find_anchor_segments
from tillhouse.llm.arrays import TextBatch, lengths_to_offsets
from tillhouse.llm.induced_sorting import sort_suffixes
from tillhouse.llm.spill import SpillWorkspace
from tillhouse.llm.tasks import (
    prepare_tasks,
    rebatch_by_bytes,
    materialize_step,
    temp_column_name,
    with_struct_fields,
)
from tillhouse.operators.grouping import with_group_aggregates
from tillhouse.operators.lookups import join_lookups
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.folders import HadoopFileSystem
from tillhouse.sources.scratch import scratch_space

# A bucket covers this many bytes of one text, which bounds its anchor count regardless of the text's length.
_BUCKET_BYTES = 1 << 14
_NO_WINDOW, _UNIQUE, _FIRST_COPY, _LATER_COPY = range(4)
_CHUNKS_SCHEMA = pa.schema(
    dict(
        id=pa.binary(),
        piece=pa.binary(),
        text=pa.binary(),
        start=pa.int64(),
        home=pa.int64(),
        dealt=pa.bool_(),
    )
)
_RANGES_SCHEMA = pa.schema(
    {"id": pa.binary(), "start": pa.int64(), "stop": pa.int64(), "text": pa.binary()}
)
_REMOVAL_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept": pa.binary(),
    }
)


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for repeat detection and partitioning. Only ``window``, in bytes, affects the result.

    A shard ends at the first bucket boundary after ``shard_bytes``. Sorting it uses about ``memory_bytes`` and spills
    the rest to ``spill_dir``, which must be mounted on every executor. This defaults to the shared checkpoint folder if
    that is mounted; otherwise shards stay in memory. Anchors found in more than ``crowd`` locations are salted.
    """

    window: int = 400
    shard_bytes: int = 4 << 20
    memory_bytes: int = 128 << 20
    spill_dir: str | None = None
    crowd: int = 1024

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("window must be at least 1")


def row_id() -> Column:
    """Return a digest of ``doc_id`` and ``text`` that distinguishes documents even with duplicate or null ids."""
    return unhex(md5(concat_ws(":", col("doc_id").cast("string"), lit(""), "text")))


def with_repeat_removal(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add ``spans``, the maximal removed byte ranges (start, stop), and ``kept``, the remaining bytes, to every row.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs elsewhere, in the same or another text.
    All occurrences are removed, including the first, and a span may split a character. Each row is a separate text
    regardless of id, so duplicate rows are repeats. Texts that are null, empty or shorter than a window have no spans.
    """
    prepare_tasks(docs.sparkSession)
    text = coalesce(col("text").cast("binary"), lit(b""))
    with scratch_space(docs.sparkSession) as scratch:
        texts = docs.select(row_id().alias("id"), text.alias("text"))
        repeats = _find_repeated_ranges(
            texts, max(config.window // 3, 1), config, scratch
        )
        spans_by_id = materialize_step(
            repeats.groupBy("id").agg(
                *alias_expressions(spans="collect_set(array(start, stop))")
            )
        )
    key_col = temp_column_name()
    spans_col = temp_column_name()
    joined = docs.withColumn(key_col, row_id()).join(
        spans_by_id.toDF(key_col, spans_col), key_col, "left"
    )
    # Send text to the Python UDF only for rows that have spans to remove.
    deduped = with_struct_fields(
        joined, _remove_ranges(when(col(spans_col).isNotNull(), text), col(spans_col))
    )
    return deduped.withColumn("kept", coalesce("kept", text)).drop(key_col, spans_col)


def strip_repeated_text(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated spans from ``text``, and drop documents that this leaves empty or whitespace-only.

    A whole character is removed if any of its bytes is. Rows without repeats, including null texts, are unchanged.
    """

    @arrow_udf("string")
    def decode_remaining_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
        remaining = [
            text
            and "".join(
                part.decode(errors="ignore")
                for part in _iter_bytes_outside_spans(text, map(dict.values, ranges))
            )
            for text, ranges in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(remaining, pa.string())

    deduped = with_repeat_removal(
        docs.select("doc_id", "text", struct("*").alias("document")), config
    )
    remaining = decode_remaining_text(
        expr("if(size(spans) > 0, binary(text), NULL)"), "spans"
    )
    rows = with_struct_fields(deduped, struct(remaining.alias("remains"))).filter(
        r"remains IS NULL OR remains RLIKE '\\S'"
    )
    return rows.select(
        col("document").withField("text", coalesce("remains", "text")).alias("row")
    ).select("row.*")


def _find_repeated_ranges(
    texts: DataFrame, anchor_bytes: int, config: RepeatSearchConfig, scratch: str
) -> DataFrame:
    """Return byte ranges (id, start, stop) whose union is exactly the repeated windows in ``texts`` (id, text)."""
    chunks = materialize_step(
        _build_candidate_chunks(texts, anchor_bytes, config, scratch), scratch
    )
    distinct = chunks.groupBy("piece", "home", "dealt").agg(
        *alias_expressions(text="first(text)", copies="count(*)")
    )
    representatives = distinct.selectExpr(
        "home",
        "dealt",
        "text",
        "explode(if(copies > 1, array(piece, concat(piece, X'00')), array(piece))) AS id",
    )
    ranges = materialize_step(
        _find_repeats_by_shard(representatives, config, scratch), scratch
    )
    repeats = ranges.filter("text IS NULL").drop("text")
    forwarded = with_sql_columns(
        ranges.filter("text IS NOT NULL"), piece="unhex(md5(hex(id) || ':' || start))"
    )
    if forwarded.count():
        cross_bucket_repeats = _find_repeated_ranges(
            forwarded.selectExpr("piece AS id", "text"), config.window, config, scratch
        )
        repeats = materialize_step(
            repeats.union(_map_ranges_to_occurrences(forwarded, cross_bucket_repeats)),
            scratch,
        )
    return _map_ranges_to_occurrences(chunks, repeats)


def _map_ranges_to_occurrences(
    occurrences: DataFrame, chunk_ranges: DataFrame
) -> DataFrame:
    """Convert chunk-relative ranges to source offsets for every occurrence (id, start) of the chunk."""
    lookup = chunk_ranges.selectExpr("id AS piece", "start AS first", "stop AS last"), [
        "piece"
    ]
    joined = join_lookups(
        occurrences.select("id", "start", "piece"),
        lookup,
        spread_by=["id", "start"],
        how="inner",
    )
    return joined.selectExpr("id", "start + first AS start", "start + last AS stop")


def _build_candidate_chunks(
    texts: DataFrame, anchor_bytes: int, config: RepeatSearchConfig, scratch: str
) -> DataFrame:
    """Return chunks that may contain repeats, with a digest (``piece``), bucket (``home``) and salted flag (``dealt``)."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            anchors = find_anchor_segments(
                TextBatch.of(batch["text"]), config.window, anchor_bytes
            )
            ids = batch["id"].combine_chunks().take(anchors.row)
            columns = [
                ids,
                anchors.start,
                anchors.stop,
                anchors.anchor.view(np.int64),
                anchors.occurrences,
            ]
            yield pa.record_batch(
                columns, ["id", "start", "stop", "anchor", "occurrences"]
            )

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                chunk
                for row in batch.to_pylist()
                for chunk in _merge_adjacent_segments(row, config.window)
            ]
            yield pa.RecordBatch.from_pylist(chunks, _CHUNKS_SCHEMA)

    schema = "id binary, start bigint, stop bigint, anchor bigint, occurrences bigint"
    segments = materialize_step(texts.mapInArrow(extract_segments, schema), scratch)
    anchor_aggs = {
        "total": "sum(occurrences)",
        "home": f"min(xxhash64(id, start div {_BUCKET_BYTES}))",
        "homes": (
            f"ceil(count(*) / {config.crowd:d})"
            if anchor_bytes < config.window
            else "1L"
        ),
    }
    segment_stats = with_group_aggregates(
        segments, ["anchor"], anchor_aggs, spread_by=["id", "start"], having="total > 1"
    )
    segment_aggs = alias_expressions(
        stretches="collect_set(array(start, stop, if(homes > 1, anchor, home), homes))"
    )
    candidates = texts.join(
        materialize_step(
            segment_stats.filter("total > 1").groupBy("id").agg(*segment_aggs), scratch
        ),
        "id",
    )
    return candidates.mapInArrow(
        extract_chunks,
        "id binary, piece binary, text binary, start bigint, home bigint, dealt boolean",
    )


def _merge_adjacent_segments(row: dict, window: int) -> Iterator[dict]:
    """Merge a text's adjacent same-bucket segments into chunks. Salted segments stay short to deduplicate better."""
    runs: list[list[int]] = []
    for start, stop, bucket, num_buckets in sorted(row["stretches"]):
        if runs and num_buckets == 1 and runs[-1][1:] == [start, bucket, 1]:
            runs[-1][1] = stop
        else:
            runs.append([start, stop, bucket, num_buckets])
    for start, stop, bucket, num_buckets in runs:
        text = row["text"][start : stop + window - 1]
        digest = hashlib.blake2b(text, digest_size=16).digest()
        bucket ^= int.from_bytes(digest) % num_buckets
        yield {
            "id": row["id"],
            "piece": digest,
            "text": text,
            "start": start,
            "home": bucket,
            "dealt": num_buckets > 1,
        }


def _find_repeats_by_shard(
    chunks: DataFrame, config: RepeatSearchConfig, scratch: str
) -> DataFrame:
    scratch_uri = urlparse(
        HadoopFileSystem(chunks.sparkSession, scratch).arrow_uri(scratch)
    )
    mounted_dir = unquote(scratch_uri.path) if scratch_uri.scheme == "file" else None
    workspace = SpillWorkspace(config.spill_dir or mounted_dir, config.memory_bytes)

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = _assign_chunk_shards(
            (row for batch in batches for row in batch.to_pylist()), config.shard_bytes
        )
        for _, shard in groupby(rows, itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                list(_find_shard_ranges(shard, config.window, workspace)),
                _RANGES_SCHEMA,
            )

    partitioned = chunks.repartition(
        get_shuffle_partitions(chunks.sparkSession), "home"
    ).sortWithinPartitions("home")
    return partitioned.mapInArrow(
        find_partition_repeats, "id binary, start bigint, stop bigint, text binary"
    )


def _assign_chunk_shards(chunks: Iterable[dict], shard_bytes: int) -> Iterator[dict]:
    total_bytes = 0
    for _, bucket_chunks in groupby(chunks, itemgetter("home")):
        shard = total_bytes // shard_bytes
        for chunk in bucket_chunks:
            total_bytes += len(chunk["text"])
            yield chunk | {"shard": shard}


def _find_shard_ranges(
    chunks: Iterable[dict], window: int, workspace: SpillWorkspace
) -> Iterator[dict]:
    """Yield each chunk's repeated ranges and, for salted chunks, the ranges and text to forward to the second pass."""
    entries, lengths = [], []

    def iter_chunk_bytes() -> Iterator[np.ndarray]:
        for chunk in chunks:
            entries.append((chunk["id"], chunk["dealt"]))
            lengths.append(len(chunk["text"]))
            yield np.frombuffer(chunk["text"], np.uint8)

    def mask_to_byte_ranges(mask: np.ndarray) -> list[list[int]]:
        return (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
            + [0, window - 1]
        ).tolist()

    text = workspace.concatenated(iter_chunk_bytes())
    offsets = lengths_to_offsets(lengths)
    states = workspace.zeros(len(text), np.uint8)
    states_by_chunk = [
        states[offset : end - window + 1] for offset, end in zip(offsets, offsets[1:])
    ]
    for chunk_states in states_by_chunk:
        chunk_states[:] = _UNIQUE
    _mark_repeats(sort_suffixes(text, window, workspace), window, states)
    for (chunk_id, is_salted), offset, chunk_states in zip(
        entries, offsets, states_by_chunk
    ):
        for start, stop in mask_to_byte_ranges(chunk_states != _UNIQUE):
            yield {"id": chunk_id, "start": start, "stop": stop}
        for start, stop in (
            mask_to_byte_ranges(chunk_states != _LATER_COPY) if is_salted else ()
        ):
            yield {
                "id": chunk_id,
                "start": start,
                "stop": stop,
                "text": text[offset + start : offset + stop].tobytes(),
            }


def _mark_repeats(
    suffixes: Iterable[tuple[np.ndarray, np.ndarray]], window: int, states: np.ndarray
) -> None:
    """Mark repeats in ``states`` by comparing adjacent sorted suffixes, skipping windows that overrun their chunk."""
    pending = np.empty(0, np.int64)
    for positions, lcp in suffixes:
        groups = np.cumsum(lcp < window)
        is_valid = states.take(positions) != _NO_WINDOW
        members = np.concatenate([pending, positions.compress(is_valid)])
        labels = np.concatenate([np.zeros_like(pending), groups.compress(is_valid)])
        pairs = np.flatnonzero(labels[1:] == labels[:-1])
        states[members[pairs]] = np.maximum(states[members[pairs]], _FIRST_COPY)
        states[members[pairs + 1]] = _LATER_COPY
        pending = members[-1:][labels[-1:] == groups[-1]]


def _remove_ranges(text: Column, ranges: Column) -> Column:
    @arrow_udf("spans array<struct<start: bigint, stop: bigint>>, kept binary")
    def remove(texts: pa.Array, range_lists: pa.Array) -> pa.Array:
        removals = []
        for data, text_ranges in zip(texts.to_pylist(), range_lists.to_pylist()):
            spans = _merge_ranges(text_ranges or ())
            removals.append(
                (
                    spans,
                    b"".join(_iter_bytes_outside_spans(data, spans)) if spans else None,
                )
            )
        return pa.array(removals, _REMOVAL_TYPE)

    return remove(text, ranges)


def _merge_ranges(ranges: Iterable[list[int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], stop))
        else:
            spans.append((start, stop))
    return spans


def _iter_bytes_outside_spans(
    data: bytes, spans: Iterable[Iterable[int]]
) -> Iterator[bytes]:
    offset = 0
    for start, stop in spans:
        yield data[offset:start]
        offset = stop
    yield data[offset:]
