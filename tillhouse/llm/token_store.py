"""A tokenized corpus stored as wavelet matrix shards, which serve as both training data and a search index.

``shards/`` holds the files, and ``manifest/`` is a Parquet table listing each file with its global token offset.
Each task attempt writes unique file names. The manifest is written last and lists only files from committed attempts,
so a lost executor may leave an orphan file but never causes missing or duplicate tokens.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillhouse.errors import StorageError
from tillhouse.llm.arrays import (
    TextBatch,
    lengths_to_offsets,
    to_list_array,
    flat_lists,
)
from tillhouse.llm.tasks import prepare_tasks, rebatch_by_bytes, materialize_step
from tillhouse.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    PiecewiseEncoder,
    broadcast_tokenizer,
)
from tillhouse.llm.wavelet import TokenShard, WaveletMatrix
from tillhouse.operators.ordering import with_running_sums
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.folders import HadoopFileSystem
from tillhouse.sources.scratch import scratch_space

SHARD_TEXT_BYTES = 8 << 20
# Rows with the same id are range-partitioned on a text prefix, which keeps the partition bounds small.
_RANGE_KEY_BYTES = 64
_FILE_SUMMARY_DDL = "file string, n_tokens bigint, n_documents bigint, first_doc_id bigint, last_doc_id bigint"
_FILE_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(
            ("n_tokens", "n_documents", "first_doc_id", "last_doc_id"), pa.int64()
        ),
    }
)


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> TokenStore:
    """Tokenize the documents and write them in ascending doc_id order to a new or empty directory.

    Each row is one document terminated by ``end_id``, so a null or empty text produces only that token. Null ids sort
    first, and ties are broken by text. Each shard contains whole documents totaling about ``shard_text_bytes``
    of text.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    hadoop_fs = HadoopFileSystem(spark, path)
    if not hadoop_fs.is_empty(path):
        raise StorageError(f"{path} is not empty")
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    hadoop_fs.make(f"{path}/shards")
    uri = hadoop_fs.arrow_uri(f"{path}/shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        for shard_index, table in enumerate(
            rebatch_by_bytes(batches, shard_text_bytes)
        ):
            shard = _build_shard(table, _get_encoder(tokenizer), end_id)
            file_name = f"{table['slice'][0].as_py():08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}.twm"
            with filesystem.open_output_stream(f"{root}/{file_name}") as file:
                file.write(shard.to_bytes())
            entry = (
                file_name,
                shard.tokens.size,
                table.num_rows,
                shard.doc_ids[0].as_py(),
                shard.doc_ids[-1].as_py(),
            )
            yield pa.record_batch([[value] for value in entry], _FILE_SUMMARY_SCHEMA)

    sorted_docs = (
        docs.selectExpr("bigint(doc_id)", "text")
        .repartitionByRange(
            "doc_id", col("text").cast("binary").substr(1, _RANGE_KEY_BYTES)
        )
        .sortWithinPartitions("doc_id", "text")
        .selectExpr("*", "spark_partition_id() AS slice")
    )
    with scratch_space(spark) as scratch:
        files = materialize_step(
            sorted_docs.mapInArrow(write_shards, _FILE_SUMMARY_DDL), scratch
        )
        with_offsets = with_running_sums(files, ["file"], stop="n_tokens")
        with_offsets.selectExpr(
            "stop - n_tokens AS start", *_FILE_SUMMARY_SCHEMA.names
        ).write.parquet(f"{path}/manifest")
    return TokenStore(spark, path)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: Broadcast) -> PiecewiseEncoder:
    model = Tokenizer.from_str(tokenizer.value).model
    return PiecewiseEncoder(
        lambda piece: [token.id for token in model.tokenize(piece)],
        json.loads(tokenizer.value),
    )


def _build_shard(table: pa.Table, encoder: PiecewiseEncoder, end_id: int) -> TokenShard:
    batches = rebatch_by_bytes(table.to_batches(), ENCODING_BATCH_BYTES)
    ids, bounds = flat_lists(
        pa.concat_arrays(
            [encoder.encode(TextBatch.of(batch["text"])) for batch in batches]
        )
    )
    tokens = WaveletMatrix.of(np.insert(ids, bounds[1:], end_id))
    return TokenShard(
        table["doc_id"].combine_chunks(),
        lengths_to_offsets(np.diff(bounds) + 1),
        tokens,
    )


class TokenStore:
    """Reader for a directory written by ``write_token_store``. Each query runs as a Spark job over its shards."""

    def __init__(self, spark: SparkSession, path: str):
        prepare_tasks(spark)
        self.manifest = spark.read.schema(f"start bigint, {_FILE_SUMMARY_DDL}").parquet(
            f"{path}/manifest"
        )
        self._uri = HadoopFileSystem(spark, path).arrow_uri(f"{path}/shards")

    def documents(self) -> DataFrame:
        """Return each document's doc_id, token ``ids`` (including the end token) and global token offset ``start``."""

        def unpack_documents(shard: TokenShard, shard_start: int) -> Iterator[dict]:
            ids = to_list_array(shard.tokens.values(), shard.bounds)
            yield {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.bounds[:-1],
                "ids": ids,
            }

        return self._over_shards(
            unpack_documents, "doc_id bigint, start bigint, ids array<int>"
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return (position, token_id) for positions in ``[start, stop)``. Only overlapping shards are read."""

        def read_tokens(shard: TokenShard, shard_start: int) -> Iterator[dict]:
            positions = np.arange(
                max(start - shard_start, 0), min(stop - shard_start, shard.tokens.size)
            )
            yield {
                "position": shard_start + positions,
                "token_id": shard.tokens.access(positions),
            }

        overlap_predicate = f"start < {stop:d} AND start + n_tokens > {start:d}"
        return self._over_shards(
            read_tokens, "position bigint, token_id int", overlap_predicate
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count each token's ``occurrences`` and the ``documents`` containing it, using only rank queries."""

        def count_tokens(shard: TokenShard, _: int) -> Iterator[dict]:
            for token_id in set(token_ids):
                counts = shard.tokens.counts(token_id, shard.bounds)
                yield {
                    "token_id": np.int32([token_id]),
                    "found": [counts.sum()],
                    "holders": [np.count_nonzero(counts)],
                }

        by_token = self._over_shards(
            count_tokens, "token_id int, found bigint, holders bigint"
        ).groupBy("token_id")
        return by_token.sum("found", "holders").toDF(
            "token_id", "occurrences", "documents"
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the doc_id, document ``offset`` and corpus ``position`` of every occurrence of a token."""

        def find_occurrences(shard: TokenShard, shard_start: int) -> Iterator[dict]:
            positions = shard.tokens.occurrences(token_id)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            offsets = positions - shard.bounds[doc_indices]
            yield {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
                "position": shard_start + positions,
            }

        return self._over_shards(
            find_occurrences, "doc_id bigint, offset bigint, position bigint"
        )

    def _over_shards(
        self,
        query_shard: Callable[[TokenShard, int], Iterable[dict]],
        schema: str,
        predicate: str = "true",
    ) -> DataFrame:
        uri = self._uri

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = arrow_fs.FileSystem.from_uri(uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with filesystem.open_input_stream(f"{root}/{entry['file']}") as file:
                    shard = TokenShard.from_bytes(file.read())
                yield from map(pa.record_batch, query_shard(shard, entry["start"]))

        files = self.manifest.filter(predicate).select("file", "start")
        return files.repartitionByRange(
            get_shuffle_partitions(files.sparkSession), "start"
        ).mapInArrow(scan_shards, schema)
