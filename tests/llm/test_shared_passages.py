from __future__ import annotations

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    find_shared_word_positions,
)
from tillhouse.llm.repeated_spans import row_id
from tillhouse.llm.shared_passages import find_shared_passages


def assert_matches_brute_force(spark, texts, window, crowd):
    docs, expected = documents(spark, texts), []
    for doc_id, positions in enumerate(find_shared_word_positions(texts, window)):
        boundaries = sorted(positions ^ {position + 1 for position in positions})
        expected += [
            (doc_id, start, stop)
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
    actual_df = docs.withColumn("id", row_id()).join(
        find_shared_passages(docs, window, crowd), "id"
    )
    assert sorted(actual_df.select("doc_id", "start", "stop").collect()) == expected


@pytest.mark.parametrize("crowd", [3, 100_000])
def test_quotes_duplicates_and_periodic_texts_match_brute_force(spark, crowd):
    passage = generate_prose(150, 1)
    base_words = generate_prose(120, 2).split()
    quoting_texts = [
        f"{generate_prose(seed, seed)} {passage[seed * 9 :]} {generate_prose(70, seed + 50)}"
        for seed in range(10, 30)
    ]
    split_passage_texts = [
        " ".join(base_words[:40]),
        " ".join(base_words[40:80]),
        " ".join(base_words),
    ]
    periodic_texts = [
        "x " * 51,
        "X\n" * 300,
        "y " * 300,
        f"{generate_prose(90, 3)} {generate_prose(20, 4)} {generate_prose(90, 3)}",
    ]
    duplicate_texts = [
        generate_prose(300, 5),
        generate_prose(300, 5),
        generate_prose(600, 6),
        replace_words(generate_prose(600, 6), 100, 151, 203, 400),
    ]
    assert_matches_brute_force(
        spark,
        [
            *quoting_texts,
            *split_passage_texts,
            *periodic_texts,
            *duplicate_texts,
            *EDGE_CASE_TEXTS,
        ],
        51,
        crowd,
    )


@pytest.mark.parametrize("window", [1, 13])
def test_dense_random_passages_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_brute_force(spark, [*texts, *EDGE_CASE_TEXTS], window, crowd=300)


def test_word_matching_is_sensitive_to_every_byte_and_chunk_order(spark):
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    words = [
        a,
        a + "\0",
        a + b,
        b + a,
        a + b + c,
        a + c + b,
        a + b + c + "d",
        a + b + c + "e",
        "\0",
        "\0\0",
    ]
    assert_matches_brute_force(spark, [*words, c * 3, c.upper() * 3], 1, crowd=300)


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_input_without_words_has_no_shared_passages(spark, texts):
    assert find_shared_passages(documents(spark, texts)).count() == 0


def test_duplicate_rows_produce_one_shared_passage(spark):
    docs = documents(
        spark,
        [generate_prose(60, 1), generate_prose(60, 1), generate_prose(70, 2)],
        [7, 7, 7],
    )
    assert find_shared_passages(docs).select("start", "stop").collect() == [(0, 60)]
