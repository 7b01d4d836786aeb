"""Queries that run each corpus operator on a whole corpus folder. Each takes (spark, data_dir).

Large outputs, such as token ids and deduplicated texts, are summarised by their sizes and digests.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2, size

from tillhouse.functions.sql import alias_expressions
from tillhouse.llm import quality_rules
from tillhouse.llm.bpe import decode_ids, encode_texts
from tillhouse.llm.corpus import (
    IS_HELD_OUT,
    read_benchmark,
    read_documents,
    read_training_labels,
)
from tillhouse.llm.cross_entropy import cross_entropy_difference
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.known_licenses import builtin_licenses
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.near_duplicates import (
    SimilarityJoinConfig,
    find_near_duplicate_groups,
)
from tillhouse.llm.quality_classifier import fit_quality_model, score_quality
from tillhouse.llm.repeated_spans import RepeatSearchConfig, with_repeat_removal, row_id
from tillhouse.llm.sharding import HashRing, assign_shards
from tillhouse.llm.shared_passages import find_shared_passages
from tillhouse.llm.token_store import write_token_store
from tillhouse.llm.tokenizing import pack_ids
from tillhouse.sources.scratch import create_scratch_folder


def expected_sql(name: str) -> str:
    """Load the DuckDB SQL that computes the named query's expected result independently of Spark."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier fitted on the training labels, and flag the held-out fold."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the known licence that each document matches, and the licences declared in its lines."""
    scanned = scan_licenses(read_documents(spark, data_dir), builtin_licenses(spark))
    return scanned.select(
        "doc_id",
        "text_digest",
        "license_id",
        *alias_expressions(
            n_licenses="size(licenses)", licenses="array_join(licenses, ',')"
        ),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matching benchmark items, based on ten-word n-gram overlap."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    metrics = alias_expressions(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    return contamination.select("doc_id", "n_words", "n_hit", *metrics)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking those that share at least 85% of their five-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityJoinConfig(percent=85)
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality rule results, then apply the standard policy to every document."""
    rule_results = quality_rules.write_rule_results(
        read_documents(spark, data_dir), f"{create_scratch_folder(spark)}/ledger"
    )
    return quality_rules.apply_policy(
        rule_results, quality_rules.STANDARD_POLICY
    ).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"NOT {quality_rules.BASE_POLICY.keeps()} AS base_failed",
        *(
            "kept",
            "failure_bits",
            "array_join(failed_rules, ',') AS failed_rules",
            "policy",
        ),
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by cross-entropy difference, using the documents labelled good as the target set."""
    target_ids = (
        read_training_labels(spark, data_dir)
        .filter("quality = 1")
        .selectExpr("doc_id", "true AS in_target")
    )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    # The labels grow with the corpus. A shuffle hash join gives the same plan at any scale and avoids sorting the text.
    return cross_entropy_difference(
        docs.join(target_ids.distinct().hint("shuffle_hash"), "doc_id", "left")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    return decode_ids(encode_texts(read_documents(spark, data_dir))).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(pack_ids("ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring repeated in the corpus, and summarise the removed and kept bytes per document.

    A passage of more than 50 words can be under 400 bytes, in which case it is kept. ``n_shared_words`` counts the
    words in all passages of more than 50 words shared with another document, whether or not they are removed.
    """
    docs = read_documents(spark, data_dir)
    shared = (
        find_shared_passages(docs, window=51)
        .groupBy("id")
        .agg(*alias_expressions(n_shared_words="sum(stop - start)"))
    )
    metrics = alias_expressions(
        n_bytes="bigint(coalesce(octet_length(text), 0))",
        n_removed="aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )
    removal_stats = with_repeat_removal(docs, RepeatSearchConfig(window=400)).select(
        row_id().alias("id"), "doc_id", *metrics
    )
    return (
        removal_stats.join(shared, "id", "left")
        .drop("id")
        .fillna({"n_shared_words": 0})
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenised corpus as wavelet matrix files, then read back and summarise each document."""
    store = write_token_store(
        read_documents(spark, data_dir),
        f"{create_scratch_folder(spark)}/tokens",
        end_id=0,
    )
    return store.documents().select(
        "doc_id",
        "start",
        size("ids").cast("bigint").alias("n_tokens"),
        crc32(pack_ids("ids")).alias("ids_crc32"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one. ``size`` includes 8 bytes for the id."""
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        *alias_expressions(
            size="coalesce(octet_length(text), 0) + 8L",
            text_crc32="crc32(coalesce(text, ''))",
        ),
    )
    return assign_shards(doc_stats, HashRing(shards=24)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
