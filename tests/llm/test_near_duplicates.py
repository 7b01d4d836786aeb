from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    generate_prose,
    with_extra_columns,
)
from tillhouse.llm.arrays import TextBatch
from tillhouse.llm.near_duplicates import (
    SimilarityJoinConfig,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from tillhouse.llm.shingles import ShingleSets


def brute_force_groups(
    texts: list[str | None], threshold_pct: int
) -> dict[int, tuple[int, int]]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and labels[a] != labels[b]
            and 100 * len(shingles[a] & shingles[b])
            >= threshold_pct * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return {
        doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in range(len(texts))
    }


def assert_matches_brute_force(spark, texts, config):
    rows = collect_by_doc_id(
        find_near_duplicate_groups(documents(spark, texts), config)
    )
    actual = {
        doc_id: (row["n_shingles"], row["component_id"]) for doc_id, row in rows.items()
    }
    assert actual == brute_force_groups(texts, config.percent)
    return rows


def test_similarity_threshold_is_exact_and_inclusive(spark):
    originals = [generate_prose(104, seed) for seed in range(200)]
    truncated = [
        " ".join(text.split()[: 89 - i % 2]) for i, text in enumerate(originals)
    ]
    rows = assert_matches_brute_force(
        spark,
        [*originals, *truncated, *EDGE_CASE_TEXTS],
        SimilarityJoinConfig(percent=85),
    )
    assert [rows[200 + i]["kept"] for i in range(200)] == [False, True] * 100


def test_clusters_chains_and_shared_passages_match_brute_force_with_small_leaves_and_blocks(
    spark,
):
    rng = random.Random(1)
    base_text = generate_prose(150, 1)
    passage = generate_prose(70, 2)
    cluster = [
        replace_words(
            base_text, *rng.sample(range(150), rng.choice([1, 2, 2, 3])), mark=i
        )
        for i in range(80)
    ]
    variants = [replace_words(text, 75) for text in cluster[::5]]
    chain = [
        replace_words(generate_prose(300, 3), *range(0, 20 * step, 7))
        for step in range(12)
    ]
    texts = [
        *cluster,
        *variants,
        *chain,
        *(f"{passage} {generate_prose(50, seed)}" for seed in range(10, 130)),
        *[passage] * 100,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, texts, SimilarityJoinConfig(leaf_size=6, block_bytes=40_000)
    )


def test_minhash_agreement_approximates_jaccard_similarity():
    texts = [
        text
        for seed in range(100)
        for text in (
            generate_prose(204, seed),
            " ".join(generate_prose(204, seed).split()[:164]),
        )
    ]
    signatures = ShingleSets.of(TextBatch.of(pa.array(texts)), 5).minwise(256)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01) and agreement.std() < 0.032


def test_higher_recall_requires_more_trees():
    assert (
        1
        == SimilarityJoinConfig(percent=100).trees
        < SimilarityJoinConfig(recall=0.9).trees
        < SimilarityJoinConfig().trees
    )


def test_handles_edge_case_ids_column_name_collisions_and_empty_input(spark):
    text = generate_prose(100, 1)
    docs = documents(
        spark,
        [text, text, replace_words(text, 0), text, None, None],
        [-5, -5, 2**62, None, 7, 8],
    )
    docs = with_extra_columns(docs, "kept", "component_id", "pivot")
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "-5",
        "-5",
        "7",
        "8",
        "None",
    ]
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
