"""Helpers for running vectorized code on size-bounded batches in Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline

import tillhouse
from tillhouse.llm.arrays import TextBatch, lengths_to_offsets
from tillhouse.session import apply_defaults, temporary_defaults
from tillhouse.sources.folders import HadoopFileSystem
from tillhouse.sources.scratch import create_scratch_folder, stage

# Arrays derived from a batch of this size fit in the CPU cache.
BATCH_BYTES = 1 << 20
_BYTES_PER_ROW = 32

# Spark's defaults suit short rows. Thousands of documents in one batch would take hundreds of megabytes.
_LONG_ROW_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_tasks(spark: SparkSession) -> None:
    """Set batch sizes suited to long texts, unless already configured, and ship this package to the executors."""
    apply_defaults(spark, _LONG_ROW_CONF)
    package_dir = Path(tillhouse.__file__).parent
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{create_scratch_folder(spark)}/tillhouse-{uuid.uuid4().hex}.zip"
    HadoopFileSystem(spark, path).write_file(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def materialize_step(df: DataFrame, scratch: str | None = None) -> DataFrame:
    """Write an intermediate result to shared scratch space and read it back, cleaning up its upstream shuffle files."""
    with temporary_defaults(df.sparkSession, _STAGING_CONF):
        return stage(df, scratch)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    batch_bytes: int = BATCH_BYTES,
    text_col: str = "text",
) -> Iterator[pa.Table]:
    """Regroup rows into tables, ending each table with the row that brings its text size to ``batch_bytes``.

    Unused memory is released after each table because Arrow's allocator would otherwise retain it.
    """
    slices, remaining_bytes = [], batch_bytes
    for batch in batches:
        bounds = lengths_to_offsets(
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(bounds, bounds[start] + remaining_bytes)),
                batch.num_rows,
            )
            slices.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - int(bounds[stop] - bounds[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(slices)
                slices, remaining_bytes = [], batch_bytes
                pa.default_memory_pool().release_unused()
    if slices:
        yield pa.Table.from_batches(slices)
        pa.default_memory_pool().release_unused()


def map_texts(
    spark: SparkSession,
    func: Callable[[TextBatch], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to batches of the ``text`` column in an Arrow UDF, returning a column of ``return_type``."""
    prepare_tasks(spark)

    @arrow_udf(return_type)
    def map_texts_udf(texts: pa.Array) -> pa.Array:
        tables = rebatch_by_bytes([pa.record_batch({"text": texts})], batch_bytes)
        return pa.concat_arrays([func(TextBatch.of(table["text"])) for table in tables])

    return map_texts_udf("text")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add or replace a column for each struct field. Downstream filters on them do not re-evaluate the struct."""
    aliases = {
        name: temp_column_name() for name in df.select(struct).schema[0].dataType.names
    }
    expanded = df.select("*", inline(array(struct)).alias(*aliases.values()))
    return expanded.withColumns(
        {name: col(alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"
