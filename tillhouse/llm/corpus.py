"""Readers for a corpus directory: ``documents``, ``labels`` and ``benchmark``, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Hold out one of four folds from training so it can be used for evaluation.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        f"NOT ({IS_HELD_OUT})"
    )
