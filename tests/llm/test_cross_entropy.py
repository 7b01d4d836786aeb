from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    with_extra_columns,
)
from tillhouse.llm.corpus import IS_HELD_OUT, read_documents
from tillhouse.llm.cross_entropy import NgramConfig, cross_entropy_difference
from tillhouse.llm.queries import target_likeness


def reference_loss(
    tokens: list, training_docs: list[list], vocab_size: int, config: NgramConfig
) -> float:
    def extract_ngrams(doc: list, order: int) -> list[tuple]:
        padded = ["start"] * (order - 1) + doc
        return [tuple(padded[i : i + order]) for i in range(len(doc))]

    probabilities, weight = [1 / vocab_size] * len(tokens), vocab_size
    for order in range(1, config.order + 1):
        ngram_counts = Counter(
            ngram for doc in training_docs for ngram in extract_ngrams(doc, order)
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        probabilities = [
            (ngram_counts[ngram] + weight * lower_order_prob)
            / (context_counts[ngram[:-1]] + weight)
            for ngram, lower_order_prob in zip(
                extract_ngrams(tokens, order), probabilities
            )
        ]
        weight = config.prior_weight
    return -sum(map(math.log2, probabilities)) / len(tokens)


@pytest.mark.parametrize(
    "models",
    [NgramConfig(1), NgramConfig(2, block_bytes=300), NgramConfig(3, 2.5, 300)],
)
def test_losses_match_leave_one_out_reference(spark, models):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(20 + 3 * seed, seed % 7) for seed in range(25)),
        generate_prose(20, 0),
        "on " * 17_000,
    ]
    docs = documents(spark, texts).withColumn(
        "in_target", expr("nullif(doc_id % 3, 2) = 0")
    )
    rows = collect_by_doc_id(
        cross_entropy_difference(
            with_extra_columns(docs, "block", "difference"), models
        )
    )
    tokenized = [[*(text or "").encode().lower().split(), "end"] for text in texts]
    vocab_size = len({token for tokens in tokenized for token in tokens})
    for i, tokens in enumerate(tokenized):
        target_loss = reference_loss(
            tokens,
            [tokenized[j] for j in range(0, len(tokenized), 3) if j != i],
            vocab_size,
            models,
        )
        background_loss = reference_loss(
            tokens, tokenized[:i] + tokenized[i + 1 :], vocab_size, models
        )
        assert list(rows[i].values()) == pytest.approx(
            [
                i,
                len(tokens),
                target_loss,
                background_loss,
                target_loss - background_loss,
            ]
        )


def pairwise_auc(lower_scores: list[float], higher_scores: list[float]) -> float:
    return sum(low < high for low in lower_scores for high in higher_scores) / (
        len(lower_scores) * len(higher_scores)
    )


def test_held_out_in_domain_documents_rank_first(spark, medium_dir):
    docs = read_documents(spark, medium_dir).dropDuplicates(["text"])
    flagged_df = docs.withColumn(
        "in_target", expr(f"lang = 'de' AND NOT ({IS_HELD_OUT})")
    )
    rows = (
        cross_entropy_difference(flagged_df)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .filter(IS_HELD_OUT)
        .collect()
    )
    in_domain, out_of_domain = (
        [row.difference for row in rows if (row.lang == "de") == is_target]
        for is_target in (True, False)
    )
    assert pairwise_auc(in_domain, out_of_domain) > 0.95


def test_target_likeness_separates_held_out_documents_by_quality(spark, large_dir):
    """Separation is imperfect: repeated common words score alike in both models, and duplicates favour the background."""
    scores_df = target_likeness(spark, large_dir).join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    rows = scores_df.filter(IS_HELD_OUT).collect()
    assert (
        pairwise_auc(
            *(
                [row.difference for row in rows if row.quality == label]
                for label in (1, 0)
            )
        )
        > 0.85
    )


def test_handles_empty_target_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, ["a b c"] * 3, [1, 1, None]).withColumn(
        "in_target", lit(False)
    )
    rows = cross_entropy_difference(docs).collect()
    assert Counter((row.doc_id, row.target_loss) for row in rows) == {
        (1, 2): 2,
        (None, 2): 1,
    }
    assert cross_entropy_difference(docs.filter("false")).count() == 0
