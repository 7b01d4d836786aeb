"""Start streaming queries that write micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import SMALL_FILE_SETTINGS, temporary_defaults
from tillhouse.sources.scratch import scratch_space
from tillhouse.sources.warehouse import Warehouse

# State grows with the feed, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, its rows are replayed with the same ``number`` and ``name``."""

    rows: DataFrame
    number: int
    name: str
    scratch: str


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[MicroBatch], None],
    *,
    interval: str | None,
    output_mode: str = "append",
    staged: bool = False,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` for each micro-batch.

    The query triggers every ``interval`` (such as '1 minute'). Without one, it processes all available data and stops.

    The checkpoint is stored in the warehouse so that progress and tables are retained, copied and deleted together.
    ``write_batch`` must make replays idempotent by keying its writes on the batch name or number.

    If ``staged`` is set, each micro-batch is materialized first, so it is computed only once however often
    ``write_batch`` reads it, and joins against it get accurate size statistics and adaptive query execution.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(spark) as scratch_dir:
            if staged:
                batch_df.write.parquet(f"{scratch_dir}/rows")
                batch_df = spark.read.schema(batch_df.schema).parquet(
                    f"{scratch_dir}/rows"
                )
            write_batch(
                MicroBatch(
                    batch_df, batch_id, f"{job_name}-{batch_id:010d}", scratch_dir
                )
            )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session configuration when it starts.
    with _START_LOCK, temporary_defaults(
        stream_df.sparkSession, {**_STATE_DEFAULTS, **SMALL_FILE_SETTINGS}
    ):
        return writer.option(
            "checkpointLocation", f"{warehouse.location}/checkpoints/{job_name}"
        ).start()
