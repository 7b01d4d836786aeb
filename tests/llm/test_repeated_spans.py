from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_words,
    generate_prose,
    find_shared_word_positions,
    with_extra_columns,
)
from tillhouse.llm.queries import repeated_bytes
from tillhouse.llm.repeated_spans import (
    RepeatSearchConfig,
    with_repeat_removal,
    strip_repeated_text,
)


def brute_force_remove_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list[dict], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[offset : offset + window]
        for data in encoded_texts
        for offset in range(len(data) - window + 1)
    )
    results = []
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if window_counts[data[offset : offset + window]] > 1:
                removal_mask[offset : offset + window] = b"x" * window
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(spark, texts, config):
    rows = collect_by_doc_id(with_repeat_removal(documents(spark, texts), config))
    assert [
        (rows[doc_id]["spans"], rows[doc_id]["kept"]) for doc_id in range(len(texts))
    ] == brute_force_remove_repeats(texts, config.window)


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(shard_bytes=3000, memory_bytes=1 << 19, crowd=3),
    ],
)
def test_shared_passages_duplicates_and_periodic_texts_match_brute_force(spark, search):
    passage = generate_prose(150, 1)
    base_text = generate_prose(400, 2).replace("é", "u")
    quoting_texts = [
        f"{generate_prose(seed, seed)} {passage[seed * 9 :]} {generate_prose(70, seed + 50)}"
        for seed in range(10, 30)
    ]
    threshold_texts = [
        f"<{base_text[:400]}>",
        f"[{base_text[:400]}]",
        f"<{base_text[500:899]}>",
        f"[{base_text[500:899]}]",
    ]
    split_passage_texts = [
        base_text[1000:1300],
        base_text[1300:1600],
        base_text[1000:1600],
    ]
    periodic_texts = [
        "x" * 400,
        "y" * 401,
        "é漢" * 900,
        f"{generate_prose(90, 3)} {generate_prose(20, 4)} {generate_prose(90, 3)}",
    ]
    duplicate_texts = [
        generate_prose(600, 5),
        generate_prose(600, 5),
        replace_words(generate_prose(600, 5), 100, 140, 400),
    ]
    assert_matches_brute_force(
        spark,
        [
            *quoting_texts,
            *threshold_texts,
            *split_passage_texts,
            *periodic_texts,
            *duplicate_texts,
            *EDGE_CASE_TEXTS,
        ],
        search,
    )


@pytest.mark.parametrize("window", [1, 13])
def test_dense_random_repeats_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_brute_force(
        spark, [*texts, *EDGE_CASE_TEXTS], RepeatSearchConfig(window, crowd=100)
    )


def test_repeated_bytes_query_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    rows = collect_by_doc_id(repeated_bytes(spark, small_dir))
    shared_word_counts = dict(
        zip(table["doc_id"], map(len, find_shared_word_positions(table["text"], 51)))
    )
    for doc_id, text, (spans, retained_bytes) in zip(
        table["doc_id"], table["text"], brute_force_remove_repeats(table["text"], 400)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        assert list(rows[doc_id].values()) == [
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            digest,
            shared_word_counts[doc_id],
        ]


def test_repeated_bytes_query_counts_shared_passages_too_short_to_remove(
    spark, tmp_path
):
    passage_51_words = " ".join(f"a{i}" for i in range(51))
    passage_50_words = " ".join(f"b{i}" for i in range(50))
    texts = [
        f"one {passage_51_words} two",
        f"three {passage_51_words}",
        f"four {passage_50_words} five",
        f"six {passage_50_words}",
        None,
        None,
    ]
    documents(spark, texts, [0, None, 0, None, 1, 1]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = (
        repeated_bytes(spark, str(tmp_path))
        .select("doc_id", "n_removed", "n_shared_words")
        .collect()
    )
    assert Counter(map(tuple, rows)) == {
        (0, 0, 51): 1,
        (None, 0, 51): 1,
        (0, 0, 0): 1,
        (None, 0, 0): 1,
        (1, 0, 0): 2,
    }


def test_strip_repeated_text_preserves_valid_utf8_and_columns(spark):
    passage = "0123456789" * 2
    duplicate_text = "a whole text, twice over"
    texts = [
        f"one é{passage}è two",
        f"three ɩ{passage}ç four",
        duplicate_text,
        duplicate_text,
        None,
        " ",
    ]
    docs = with_extra_columns(
        documents(spark, texts, [None, None, 1, 1, 2, 3]),
        "spans",
        "kept",
        "document",
        "id",
    )
    stripped_df = strip_repeated_text(docs, RepeatSearchConfig(window=20))
    assert stripped_df.columns == docs.columns
    assert Counter((row.text, row.kept) for row in stripped_df.collect()) == {
        (text, "extra"): 1 for text in ("one  two", "three  four", None, " ")
    }


def test_empty_input_returns_empty_result(spark):
    assert strip_repeated_text(documents(spark, [])).count() == 0
