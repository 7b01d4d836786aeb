from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, replace_words, generate_prose


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a corpus directory with null, empty, repetitive, very long and duplicate texts, and benchmark edge cases."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    question = generate_prose(14, 1)
    long_text = generate_prose(12_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 5, 11_999),
        f"{generate_prose(60, 3)} {question.upper().replace('É', 'é').replace(' ', ', ')} {generate_prose(60, 4)}",
        "buy now ### " * 40,
        "\n".join(f"- {generate_prose(8, seed)}.." for seed in range(10, 20)),
        *(generate_prose(80, seed) for seed in range(20, 30)),
    ]
    benchmark_items = {
        "item_id": [9, 10, 10, 2, 3, 4, None],
        "text": [question, question, "a a", "One!", None, "?!", "line line"],
    }
    labels = {
        "doc_id": [0, 1, 23, 24, 25, 26, 27, 28, 29],
        "quality": [0, None, 0, 0, 1, 1, 1, 1, 1],
    }
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "benchmark": benchmark_items,
        "labels": labels,
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
