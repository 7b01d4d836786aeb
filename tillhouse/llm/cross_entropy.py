"""Document scoring by cross-entropy difference (Moore and Lewis, ACL 2010).

Two n-gram models are trained: a target model on the target documents and a background model on the whole corpus. Both
use the same order, smoothing and corpus-wide vocabulary. The lower a document's per-token loss under the target model
relative to the background model, the more it resembles the target.

The models grow with the corpus, so they are never pruned, collected or broadcast. Each block of documents
pre-aggregates its n-gram counts and shuffles them to hash buckets. Each bucket sums the counts and returns the totals
to each block in request order. This limits skew: even the most frequent n-gram adds only one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    TextBatch,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    flat_lists,
    mix64,
    lengths_to_parent_indices,
)
from tillhouse.llm.tasks import prepare_tasks, rebatch_by_bytes, materialize_step
from tillhouse.session import get_shuffle_partitions

# Sentinel hashes for the document end and start tokens. Each additional start token uses the next integer.
_END, _START = 0, 1
_NGRAMS_PER_BUCKET = 1 << 21
_MODELS = ("target", "background")
_BLOCK_DDL = """block bigint, doc_ids array<bigint>, in_target array<boolean>, lengths array<bigint>,
            vocabulary array<bigint>, tokens binary, target_tokens bigint, background_tokens bigint"""
_COUNTS_DDL = "block bigint, bucket bigint, target binary, background binary"


@dataclass(frozen=True)
class NgramConfig:
    """Settings shared by the target and background models.

    Unigrams use add-one smoothing. Each higher order, up to ``order``, is interpolated with the next lower order,
    weighted as ``prior_weight`` pseudo-counts. ``block_bytes`` sets the block size and does not affect the scores.
    """

    order: int = 2
    prior_weight: float = 200.0
    block_bytes: int = 6 << 20

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior_weight <= 0:
            raise ValueError("order must be at least 1, and prior_weight positive")


def cross_entropy_difference(
    docs: DataFrame, config: NgramConfig = NgramConfig()
) -> DataFrame:
    """Return doc_id, ``n_tokens``, ``target_loss``, ``background_loss`` and their ``difference`` for each input row.

    The boolean column ``in_target`` flags the target documents; null is treated as false. Losses are in bits per
    token, and a lower difference means closer to the target. Text is split on ASCII whitespace, ASCII letters are
    lowercased and an end token is appended, so null or empty text has only the end token. Scoring is leave-one-out: a
    row's own n-grams are subtracted from both models, so target documents get no advantage. N-grams from its
    duplicates still count, so deduplicate first. With no target documents, the target model is uniform.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, rows in enumerate(
            rebatch_by_bytes(batches, config.block_bytes)
        ):
            yield _encode_block(
                rows, (TaskContext.get().partitionId() << 32) + block_index
            )

    labeled_docs = docs.selectExpr(
        "bigint(doc_id)", "text", "coalesce(in_target, false) AS in_target"
    )
    blocks = materialize_step(labeled_docs.mapInArrow(encode_partition, _BLOCK_DDL))
    token_totals = (
        blocks.selectExpr(
            *(f"coalesce(sum({model}_tokens), 0) AS {model}" for model in _MODELS)
        )
        .first()
        .asDict()
    )
    vocab_size_df = blocks.selectExpr("explode(vocabulary) AS word").selectExpr(
        "count(DISTINCT word) AS words"
    )
    vocab_size = materialize_step(vocab_size_df).first().words
    n_buckets = max(
        math.ceil(config.order * token_totals["background"] / _NGRAMS_PER_BUCKET),
        get_shuffle_partitions(spark),
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _Block(batch.slice(row, 1), config.order).counts_by_bucket(
                    n_buckets
                )

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _Block(block, config.order).scores(
            counts.sort_by("bucket"), token_totals, vocab_size, config.prior_weight
        )

    partial_counts = blocks.mapInArrow(count_ngrams, f"{_COUNTS_DDL}, ngrams binary")
    global_counts = materialize_step(
        partial_counts.groupBy("bucket").applyInArrow(
            _aggregate_bucket_counts, _COUNTS_DDL
        )
    )
    schema = (
        "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    return scores.selectExpr("*", "target_loss - background_loss AS difference")


def _encode_block(rows: pa.Table, block_id: int) -> pa.RecordBatch:
    """Encode a block of documents as one row, storing tokens as compressed indices into its word-hash dictionary."""
    hash_chunks, lengths = [], []
    for batch in rebatch_by_bytes(rows.to_batches()):
        words = TextBatch.of(batch["text"]).words()
        hash_chunks.append(np.insert(words.hashes(), words.bounds[1:], _END))
        lengths.append(words.counts + 1)
    tokens = pa.array(np.concatenate(hash_chunks).view(np.int64)).dictionary_encode()
    lengths = np.concatenate(lengths)
    list_columns = {
        "doc_ids": rows["doc_id"].combine_chunks(),
        "in_target": rows["in_target"].combine_chunks(),
        "lengths": lengths,
        "vocabulary": tokens.dictionary,
    }
    return pa.record_batch(
        {
            "block": [block_id],
            **{
                name: to_list_array(values, np.array([0, len(values)]))
                for name, values in list_columns.items()
            },
            "tokens": [
                zstandard.compress(tokens.indices.to_numpy().astype("<i4").tobytes(), 1)
            ],
            "target_tokens": [lengths[rows["in_target"].to_numpy()].sum()],
            "background_tokens": [lengths.sum()],
        }
    )


def _encode_varints(counts: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode counts as LEB128 varints, one binary value per ``row_offsets`` range. Most counts fit in one byte."""
    byte_offsets = lengths_to_offsets((np.frexp(counts | 1)[1] + 6) // 7)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = counts > 0x7F
        data[positions] = counts & 0x7F | has_more * 0x80
        positions = positions[has_more] + 1
        counts = counts[has_more] >> 7
    return to_binary_array(data, byte_offsets[row_offsets]).cast(pa.binary())


def _decode_varints(column: pa.ChunkedArray) -> np.ndarray:
    data = TextBatch.of(column).codes
    positions = np.flatnonzero(data < 0x80)
    counts = data[positions].astype(np.int64)
    active_indices = np.arange(len(positions))
    while (has_more := data[positions - 1] >= 0x80).any():
        positions = positions[has_more] - 1
        active_indices = active_indices[has_more]
        counts[active_indices] = counts[active_indices] << 7 | data[positions] & 0x7F
    return counts


def _aggregate_bucket_counts(partial_counts: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return the corpus-wide totals for each block's n-grams."""
    ngrams = TextBatch.of(partial_counts["ngrams"])
    _, inverse = np.unique(np.frombuffer(ngrams.data, "<u8"), return_inverse=True)
    columns = {"block": partial_counts["block"], "bucket": partial_counts["bucket"]}
    for model in _MODELS:
        totals = np.bincount(inverse, _decode_varints(partial_counts[model])).astype(
            np.int64
        )
        columns[model] = _encode_varints(totals[inverse], ngrams.bounds // 8)
    return pa.table(columns)


class _Block:
    """A decoded block with its sorted n-gram hashes and, per order, the index of the n-gram ending at each token."""

    def __init__(self, row: pa.Table | pa.RecordBatch, order: int):
        self._id = row["block"][0].as_py()
        self._doc_ids = row["doc_ids"][0].values
        self._in_target = flat_lists(row["in_target"])[0]
        self._lengths = flat_lists(row["lengths"])[0]
        self._firsts = lengths_to_offsets(self._lengths)[:-1]
        tokens = np.frombuffer(zstandard.decompress(row["tokens"][0].as_py()), "<i4")
        hashes = [flat_lists(row["vocabulary"])[0].view(np.uint64)]
        ngram_hashes = word_hashes = hashes[0][tokens]
        for i in range(order - 1):
            ngram_hashes = (
                mix64(self._preceding(ngram_hashes, _START + i)) + word_hashes
            )
            hashes.append(ngram_hashes)
        self._ngrams, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
        inverse = inverse.astype(np.int32)
        self._places = [
            inverse[tokens],
            *inverse[len(hashes[0]) :].reshape(order - 1, len(tokens)),
        ]

    def _preceding(
        self, values: np.ndarray, fill_value: np.ndarray | int
    ) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self._firsts] = fill_value
        return shifted

    def counts_by_bucket(self, n_buckets: int) -> pa.RecordBatch:
        """Return one row of n-grams and counts per bucket. Buckets are hash ranges, so sort order is preserved."""
        bucket_ids, bucket_sizes = np.unique(
            (self._ngrams >> 32) * np.uint64(n_buckets) >> 32, return_counts=True
        )
        columns = {
            "block": np.full(len(bucket_ids), self._id),
            "bucket": bucket_ids.astype(np.int64),
        }
        for model, token_mask in zip(
            _MODELS, (np.repeat(self._in_target, self._lengths), slice(None))
        ):
            counts = sum(
                np.bincount(indices[token_mask], minlength=len(self._ngrams))
                for indices in self._places
            )
            columns[model] = _encode_varints(counts, lengths_to_offsets(bucket_sizes))
        ngrams = to_binary_array(
            self._ngrams.astype("<u8"), 8 * lengths_to_offsets(bucket_sizes)
        )
        return pa.record_batch({**columns, "ngrams": ngrams.cast(pa.binary())})

    def scores(
        self,
        global_counts: pa.Table,
        token_totals: dict[str, int],
        vocab_size: int,
        prior_weight: float,
    ) -> pa.Table:
        doc_indices = lengths_to_parent_indices(self._lengths)
        per_doc_counts = []
        for indices in self._places:
            _, inverse, counts = np.unique(
                doc_indices * len(self._ngrams) + indices,
                return_inverse=True,
                return_counts=True,
            )
            per_doc_counts.append(counts.astype(np.int32)[inverse])
        scores = {"doc_id": self._doc_ids, "n_tokens": self._lengths}
        for model, in_model in zip(_MODELS, (self._in_target[doc_indices], True)):
            totals = _decode_varints(global_counts[model])
            leave_one_out_counts = [
                totals[indices] - in_model * doc_counts
                for indices, doc_counts in zip(self._places, per_doc_counts)
            ]
            probability = (leave_one_out_counts[0] + 1) / (
                token_totals[model] - in_model * self._lengths[doc_indices] + vocab_size
            )
            # Start and end tokens occur equally often, so reuse the end token's count.
            start_counts = leave_one_out_counts[0][self._firsts + self._lengths - 1]
            for lower_order_counts, ngram_counts in zip(
                leave_one_out_counts, leave_one_out_counts[1:]
            ):
                context_counts = self._preceding(lower_order_counts, start_counts)
                probability = (ngram_counts + prior_weight * probability) / (
                    context_counts + prior_weight
                )
            scores[f"{model}_loss"] = (
                -np.add.reduceat(np.log2(probability), self._firsts) / self._lengths
            )
        return pa.table(scores)
