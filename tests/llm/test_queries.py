"""Compare the built-in queries against DuckDB and the tokenizers library."""

from __future__ import annotations

import hashlib
import struct
import zlib

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_tables_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    expected_table,
    load_reference_tokenizer,
)
from tillhouse.llm import queries


@pytest.fixture(params=["small_dir", "odd_corpus"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.near_duplicate_components,
        queries.rule_verdicts,
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query):
    assert_tables_equal(
        query(spark, data_dir).toArrow(), expected_table(query.__name__, data_dir)
    )


def test_token_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer, start = load_reference_tokenizer(), 0
    encoded_rows = collect_by_doc_id(queries.token_round_trip(spark, data_dir))
    stored_rows = collect_by_doc_id(queries.stored_tokens(spark, data_dir))
    assert (
        encoded_rows.keys() == stored_rows.keys() == read_texts_by_id(data_dir).keys()
    )
    for doc_id, text in read_texts_by_id(data_dir).items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed, decoded = struct.pack(
            f"<{len(token_ids)}I", *token_ids
        ), tokenizer.decode(token_ids, skip_special_tokens=False)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (packed, decoded.encode())
        ]
        assert list(encoded_rows[doc_id].values()) == [doc_id, len(token_ids), *digests]
        assert list(stored_rows[doc_id].values()) == [
            doc_id,
            start,
            len(token_ids) + 1,
            zlib.crc32(packed + bytes(4)),
        ]
        start += len(token_ids) + 1


def test_shard_assignment_reports_size_and_checksum_per_document(spark, odd_corpus):
    rows = collect_by_doc_id(queries.shard_assignment(spark, odd_corpus))
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in read_texts_by_id(odd_corpus).items()
    }
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in rows.items()
    } == expected
    assert {row["shard"] for row in rows.values()} == set(range(24))
