"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tillhouse.llm.queries import expected_sql
from tillhouse.llm.tokenizing import DEFAULT_TOKENIZER

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Émile ÉMILE émile\u00a0İ ß",
    "a\x00b \x1c\x85 c\u2028d",
    "漢字 😀😀 e\u0301 \u3000 x",
    "line\nline\r\nline\n\nline",
    "a a a a a a a a a a a a",
]


def generate_prose(num_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioé"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words) + "."


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{mark}x{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def find_shared_word_positions(
    texts: Iterable[str | None], ngram_size: int
) -> list[set[int]]:
    """Return each text's word positions covered by n-grams that also occur in another text, using brute force."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    ngrams_per_doc = [
        [
            b" ".join(words[i : i + ngram_size])
            for i in range(len(words) - ngram_size + 1)
        ]
        for words in tokenized
    ]
    doc_freq = Counter(ngram for ngrams in ngrams_per_doc for ngram in set(ngrams))
    starts_per_doc = [
        [i for i, ngram in enumerate(ngrams) if doc_freq[ngram] > 1]
        for ngrams in ngrams_per_doc
    ]
    return [
        {position for start in starts for position in range(start, start + ngram_size)}
        for starts in starts_per_doc
    ]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = pa.array(texts, pa.string())
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_ids, "text": texts}))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name requires quoting, all set to the literal 'extra'."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def expected_table(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(expected_sql(query)).arrow())


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
