from __future__ import annotations

import json
import os
import random
from itertools import accumulate, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_prose,
    with_extra_columns,
)
from tillhouse.errors import InputError
from tillhouse.llm.arrays import TextBatch
from tillhouse.llm.bpe import BacktrackingEncoder, OffsetTable, decode_ids, encode_texts
from tillhouse.llm.pieces import PreTokenizer
from tillhouse.llm.tokenizing import PiecewiseEncoder, pack_ids

SPACES = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x85", "\x1c"]
FRAGMENTS = [*SPACES, "'s", "'ll", "<|endoftext|>", "<", "the", "12"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return load_reference_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer) -> PiecewiseEncoder:
    tokenizer_config = json.loads(tokenizer.to_str())
    return PiecewiseEncoder(
        BacktrackingEncoder(tokenizer_config).encode, tokenizer_config
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_piecewise_encoding_matches_reference(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(TextBatch.of(pa.array(texts))).to_pylist() == expected


def test_pre_tokenizer_matches_reference_on_short_strings(tokenizer):
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product(" \n\u2003'sl7é!", repeat=size)
    ]
    lengths = [
        len(piece)
        for text in texts
        for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert PreTokenizer([]).cuts(TextBatch.of(pa.array(texts))).tolist() == list(
        accumulate(lengths, initial=0)
    )


@pytest.mark.parametrize("alphabet", ["a", "=-", "0123456789", "etaoinshr", "漢字é"])
def test_long_word_encoding_matches_reference(tokenizer, encoder, alphabet):
    word = "".join(random.Random(1).choices(alphabet, k=40_001))
    assert encoder.encode(TextBatch.of(pa.array([word]))).to_pylist() == [
        tokenizer.encode(word).ids
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.tokenizing._REMEMBERED_BYTES", 2000)
    for text in (
        generate_prose(300, 1),
        generate_prose(300, 2),
        "",
        generate_prose(300, 1),
    ):
        assert encoder.encode(TextBatch.of(pa.array([text]))).to_pylist() == [
            tokenizer.encode(text).ids
        ]


def test_invalid_utf8_is_encoded_as_replacement_character(tokenizer, encoder):
    expected = [tokenizer.encode(text).ids for text in ("caf\ufffd", "\ufffd!")]
    assert (
        encoder.encode(TextBatch.of(pa.array([b"caf\xc3", b"\xa9!"]))).to_pylist()
        == expected
    )


def test_ties_and_unreachable_merges_follow_merge_order():
    merges = [
        ("a", "a"),
        ("b", "a"),
        ("a", "b"),
        ("ab", "a"),
        ("aa", "a"),
        ("a", "aa"),
        ("ba", "ab"),
        ("aa", "aa"),
    ]
    vocab = dict.fromkeys(["a", "b", *map("".join, merges)])
    model = models.BPE(
        {token: token_id for token_id, token in enumerate(reversed(vocab))}, merges
    )
    small_encoder = BacktrackingEncoder(json.loads(Tokenizer(model).to_str()))
    for word in (
        "".join(letters)
        for size in range(1, 10)
        for letters in product("ab", repeat=size)
    ):
        assert small_encoder.encode(word) == [
            token.id for token in model.tokenize(word)
        ]


def test_decoding_random_ids_matches_reference(tokenizer):
    rng = random.Random(1)
    id_sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(rng.randrange(12))]
        for _ in range(2000)
    ]
    id_sequences.append([50_256])
    decoded = OffsetTable(json.loads(tokenizer.to_str())).decode(
        pa.array(id_sequences, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == tokenizer.decode_batch(
        id_sequences, skip_special_tokens=False
    )


def test_edge_case_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(100_000, 1), "again", "again"]
    docs = with_extra_columns(
        documents(spark, texts, [None] * len(texts)), "ids", "decoded"
    )
    assert [row.decoded for row in decode_ids(encode_texts(docs)).collect()] == [
        text or "" for text in texts
    ]
    assert decode_ids(encode_texts(documents(spark, []))).collect() == []
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 64],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(invalid_ids_df).collect()] == ["", "a"]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(InputError, match="byte-level"):
        encode_texts(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_encoding_udf_appears_once_in_plan_when_ids_are_reused(spark, capsys):
    decode_ids(encode_texts(documents(spark, ["once"]))).select(
        "ids", pack_ids("ids"), "decoded"
    ).explain()
    assert capsys.readouterr().out.count("over_texts(") == 1
