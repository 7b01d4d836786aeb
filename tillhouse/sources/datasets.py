"""Readers for the feeds and tables in a data folder, each stored as ``<name>.parquet`` (a file or a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import (
    CUSTOMERS,
    PRODUCTS,
    RAW_RECORD,
    SALES,
    TRANSACTIONS,
    to_ddl,
)

DATASET_SCHEMAS = {
    "sale_feed": {
        "record_id": "bigint",
        "batch_id": "bigint",
        "received_at": "timestamp_ntz",
        **RAW_RECORD,
    },
    "feed_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "feed_lines": {
        "line_id": "bigint",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
    "sales_wide": SALES.columns,
    "star_transactions": TRANSACTIONS.columns,
    "star_customers": CUSTOMERS.columns,
    "star_products": PRODUCTS.columns,
    "extra_products": PRODUCTS.columns,
}

_MICRO_BATCH_BYTES_PER_CORE = 128 << 20


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(to_ddl(DATASET_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream that also picks up files added later."""
    reader = spark.readStream.schema(to_ddl(DATASET_SCHEMAS[name])).option(
        "maxBytesPerTrigger", get_micro_batch_bytes(spark)
    )
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def get_micro_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch: about one split per core."""
    return _MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
