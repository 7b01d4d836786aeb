"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence equals the standard BPE output if and only if every adjacent pair is compatible, that is, re-encodes
to the same pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore never applies
merges. It takes the longest Aho-Corasick match at each position, then tries shorter tokens or backtracks when a pair
is incompatible. Dead-end positions are never revisited, which keeps the running time linear.
"""

from __future__ import annotations

import json
import math
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from tillhouse.llm.arrays import (
    TextBatch,
    lengths_to_offsets,
    to_binary_array,
    flat_lists,
)
from tillhouse.llm.tasks import map_texts, prepare_tasks, with_struct_fields
from tillhouse.llm.tokenizing import (
    BYTE_TO_UNICODE,
    ENCODING_BATCH_BYTES,
    PiecewiseEncoder,
    broadcast_tokenizer,
)

_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}
_PAIR_CACHE_SIZE = 1 << 17


class BacktrackingEncoder:
    """A backtracking encoder built from a parsed byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_config: dict):
        vocab = tokenizer_config["model"]["vocab"]
        id_to_token = {
            token_id: token for token, token_id in vocab.items() if len(token) == 1
        }
        self._rank = dict.fromkeys(id_to_token, -1)
        self._halves: dict[int, tuple[int, int]] = {}
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(tokenizer_config["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token_id = vocab[first], vocab[second], vocab[first + second]
            # Skip unreachable merges, whose two tokens can never be adjacent at this rank.
            if (
                left in id_to_token
                and right in id_to_token
                and self._stay_apart(left, right)
            ):
                id_to_token[token_id], self._halves[token_id] = first + second, (
                    left,
                    right,
                )
                self._rank[token_id] = self._rank_of_pair[left, right] = rank

        self._length = [
            len(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 1)
        ]
        self._automaton = ahocorasick.Automaton()
        for token_id, token in id_to_token.items():
            self._automaton.add_word(token, token_id)
        self._automaton.make_automaton()
        self._shorter = {
            token_id: self._longest_prefix(token[:-1])
            for token_id, token in id_to_token.items()
        }
        # A full compatibility table would have billions of entries, so check pairs lazily and cache the results.
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def _longest_prefix(self, text: str) -> int | None:
        while text and text not in self._automaton:
            text = text[:-1]
        return self._automaton.get(text) if text else None

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing adjacent merges in reverse order."""
        rank_limit = math.inf
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._halves[left][1]
            elif self._rank[right] >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge also wins a tie.
                rank_limit = self._rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def encode(self, piece: str) -> list[int]:
        """Return the token ids of a non-empty piece of text, given in the vocabulary's byte-level alphabet."""
        lengths = self._length
        prefix_ids = self._shorter
        is_compatible = self._compatible
        # Matches are ordered by end position, so the last match for each start position is the longest.
        longest_match = {
            end + 1 - lengths[token_id]: token_id
            for end, token_id in self._automaton.iter(piece)
        }
        token_ids: list[int] = []
        dead_ends = set()
        pos, token_id = 0, longest_match[0]
        while pos < len(piece):
            if token_id is None:
                dead_ends.add(pos)
                pos, token_id = (
                    pos - lengths[token_ids[-1]],
                    prefix_ids[token_ids.pop()],
                )
            elif pos + lengths[token_id] in dead_ends or (
                token_ids and not is_compatible(token_ids[-1], token_id)
            ):
                token_id = prefix_ids[token_id]
            else:
                token_ids.append(token_id)
                pos += lengths[token_id]
                token_id = longest_match.get(pos)
        return token_ids


class OffsetTable:
    """A decoding table that stores all token bytes in one buffer, with offsets indexed by token id."""

    def __init__(self, tokenizer_config: dict):
        vocab = tokenizer_config["model"]["vocab"]
        id_to_bytes = {
            id_: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for token, id_ in vocab.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode()
            for token in tokenizer_config["added_tokens"]
        }
        self._unknown = max(id_to_bytes) + 1
        tokens = [id_to_bytes.get(id_, b"") for id_ in range(self._unknown + 1)]
        self._tokens = to_binary_array(
            b"".join(tokens), lengths_to_offsets([len(token) for token in tokens])
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, list_offsets = flat_lists(id_lists)
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown).astype(
            np.int32, copy=False
        )
        _, byte_offsets, data = self._tokens.take(ids).buffers()
        texts = TextBatch(
            data.to_pybytes(), np.frombuffer(byte_offsets, np.int64)[list_offsets]
        ).as_valid_utf8()
        return to_binary_array(texts.data, texts.bounds).cast(pa.string())


@lru_cache(maxsize=1)
def _get_encoder(tokenizer: Broadcast) -> PiecewiseEncoder:
    tokenizer_config = json.loads(tokenizer.value)
    return PiecewiseEncoder(
        BacktrackingEncoder(tokenizer_config).encode, tokenizer_config
    )


@lru_cache(maxsize=1)
def _get_offset_table(tokenizer: Broadcast) -> OffsetTable:
    return OffsetTable(json.loads(tokenizer.value))


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize each text into ``ids``, without truncating or adding special tokens. Null or empty text has no ids."""
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    ids = map_texts(
        spark,
        lambda texts: _get_encoder(tokenizer).encode(texts),
        "array<int>",
        ENCODING_BATCH_BYTES,
    )
    # With a plain column, Spark would inline the UDF into every function that reads the ids and re-encode the text.
    return with_struct_fields(docs, struct(ids.alias("ids")))


def encode_and_verify(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``ids`` (see ``encode_texts``) and ``round_trips``, whether they decode to the original text, in one pass."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def process_batch(texts: TextBatch) -> pa.Array:
        ids = _get_encoder(tokenizer).encode(texts)
        round_trips = pc.equal(
            _get_offset_table(tokenizer).decode(ids),
            to_binary_array(texts.data, texts.bounds),
        )
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "round_trips"])

    fields = map_texts(
        docs.sparkSession,
        process_batch,
        "ids array<int>, round_trips boolean",
        ENCODING_BATCH_BYTES,
    )
    return with_struct_fields(docs, fields)


def decode_ids(df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens.

    Null lists, null ids and unknown ids decode to empty text. Invalid UTF-8 sequences are replaced by U+FFFD.
    """
    prepare_tasks(df.sparkSession)
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_file)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _get_offset_table(tokenizer).decode(id_lists)

    return df.withColumn("decoded", decode("ids"))
