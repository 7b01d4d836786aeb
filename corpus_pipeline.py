"""Corpus preprocessing pipeline: quality filtering, document and passage deduplication, decontamination, tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory containing the labels and the benchmark.
Every stage except the last preserves its input columns. Empty input produces empty output, and null text is treated as
an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size, struct

from tillhouse.llm.bpe import encode_and_verify
from tillhouse.llm.corpus import read_benchmark, read_documents, read_training_labels
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.near_duplicates import SimilarityJoinConfig, remove_near_duplicates
from tillhouse.llm.quality_classifier import fit_quality_model, score_quality
from tillhouse.llm.repeated_spans import RepeatSearchConfig, strip_repeated_text
from tillhouse.llm.tasks import materialize_step

# Low enough to catch a passage of 50 short words, but high enough to ignore common boilerplate lines.
MIN_REPEAT_BYTES = 200


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that an operator's output columns cannot overwrite them."""
    return docs.select("text", struct("*").alias("document"))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and keep the rows it accepts."""
    model = fit_quality_model(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return (
        score_quality(_nest_input_columns(docs), model)
        .filter("predicted = 1")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id per connected component of near duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return remove_near_duplicates(
        docs, SimilarityJoinConfig(percent=80, shingle_words=5)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages, drop documents that contain nothing else, and recompute ``n_chars``."""
    stripped_df = strip_repeated_text(docs, RepeatSearchConfig(window=MIN_REPEAT_BYTES))
    if "n_chars" not in docs.columns:
        return stripped_df
    return stripped_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that have no word-level 10-gram overlap with the benchmark."""
    return (
        find_contamination(_nest_input_columns(docs), read_benchmark(spark, sf_dir))
        .filter("n_hit = 0")
        .select("document.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, adding or replacing ``ids``, ``n_tokens`` and ``round_trips`` (ids decode back to the text)."""
    return encode_and_verify(docs).withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize_step(stage_fn(spark, docs, sf_dir))
    return docs
