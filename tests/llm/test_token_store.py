from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import configured
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_prose,
    with_extra_columns,
)
from tillhouse.errors import StorageError
from tillhouse.llm.token_store import TokenStore, write_token_store
from tillhouse.llm.wavelet import TokenShard, WaveletMatrix

END, FULL_STOP = 50_256, 13


@pytest.mark.parametrize(
    ("size", "alphabet"),
    [(0, 1), (1, 1), (64, 2), (129, 5), (3000, 300), (500, 200_000)],
)
def test_wavelet_matrix_queries_match_numpy(size, alphabet):
    values = np.random.default_rng(size).integers(alphabet, size=size)
    serialized = TokenShard(
        pa.array([1]), np.array([0, size]), WaveletMatrix.of(values)
    ).to_bytes()
    matrix = TokenShard.from_bytes(serialized).tokens
    bounds = np.array([0, size // 3, size])
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(size)).tolist()
        == values.tolist()
    )
    for value in {-1, 0, alphabet, 1 << 20, *values[:20].tolist()}:
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        assert matrix.counts(value, bounds).tolist() == [
            segment.sum() for segment in np.split(values == value, [size // 3])
        ]


def test_corrupted_shards_raise_storage_error():
    serialized = TokenShard(
        pa.array([1]), np.array([0, 999]), WaveletMatrix.of(np.arange(999))
    ).to_bytes()
    # These files are corrupted on purpose.
    for corrupted in (
        b"",
        serialized[:-9],
        b"XXXX" + serialized[4:],
        serialized[:-1] + bytes([serialized[-1] ^ 1]),
    ):
        with pytest.raises(StorageError):
            TokenShard.from_bytes(corrupted)


def test_multi_shard_store_supports_read_count_and_search(spark, tmp_path):
    texts = [
        "no id",
        "tie a",
        "tie a",
        "tie b",
        *EDGE_CASE_TEXTS,
        generate_prose(20_000, 1),
        *(generate_prose(30, seed) for seed in range(40)),
    ]
    doc_ids = [None, -3, -3, -3, *range(len(texts) - 4)]
    docs = with_extra_columns(
        documents(spark, texts[::-1], doc_ids[::-1]), "slice", "ids"
    )
    write_token_store(docs, str(tmp_path), END, shard_text_bytes=1000)
    # The store must ignore orphaned files from failed task attempts.
    (tmp_path / "shards" / "00000000-000000-unfinished.twm").write_bytes(b"TWM1")
    store = TokenStore(spark, str(tmp_path))

    encoded_docs = [
        [*encoding.ids, END]
        for encoding in load_reference_tokenizer().encode_batch(
            [text or "" for text in texts]
        )
    ]
    tokens = [
        (doc_id, offset, token)
        for doc_id, token_ids in zip(doc_ids, encoded_docs)
        for offset, token in enumerate(token_ids)
    ]
    start_positions = [
        position for position, (_, offset, _) in enumerate(tokens) if offset == 0
    ]
    full_stop_occurrences = [
        (doc_id, offset, position)
        for position, (doc_id, offset, token) in enumerate(tokens)
        if token == FULL_STOP
    ]
    assert store.manifest.count() > 5
    assert store.documents().orderBy("start").collect() == list(
        zip(doc_ids, start_positions, encoded_docs)
    )
    assert (
        store.occurrences(FULL_STOP).orderBy("position").collect()
        == full_stop_occurrences
    )
    assert sorted(store.counts([FULL_STOP, END, 99_999]).collect()) == [
        (
            FULL_STOP,
            len(full_stop_occurrences),
            sum(FULL_STOP in token_ids for token_ids in encoded_docs),
        ),
        (END, len(texts), len(texts)),
        (99_999, 0, 0),
    ]
    tail_range = range(len(tokens) - 1500, len(tokens))
    assert sorted(
        store.tokens_between(tail_range.start, tail_range.stop + 9).collect()
    ) == [(position, tokens[position][2]) for position in tail_range]


def test_documents_with_skewed_id_are_split_across_tasks_and_stay_sorted(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(20, seed) for seed in range(300))]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store = write_token_store(
            documents(spark, texts, [None] * len(texts)), str(tmp_path), END
        )
    expected = load_reference_tokenizer().encode_batch(
        sorted((text or "" for text in texts), key=str.encode)
    )
    assert [row.ids for row in store.documents().orderBy("start").collect()] == [
        [*encoding.ids, END] for encoding in expected
    ]
    assert max(row.n_documents for row in store.manifest.collect()) < len(texts) / 4


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), END).documents().count()
        == 0
    )
    with pytest.raises(StorageError, match="not empty"):
        write_token_store(documents(spark, ["more"]), str(tmp_path), END)
