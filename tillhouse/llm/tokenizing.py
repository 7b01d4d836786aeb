"""Shared utilities for byte-level BPE encoders: tokenizer loading and cached encoding of pre-tokenized pieces."""

from __future__ import annotations

import json
import os
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillhouse.errors import InputError
from tillhouse.llm.arrays import TextBatch, to_binary_array, to_list_array, flat_lists
from tillhouse.llm.pieces import PreTokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger batches contain more duplicate pieces, which are encoded only once.
ENCODING_BATCH_BYTES = 2 << 20

_REMEMBERED_BYTES = 7 << 20
# Usage counts decay with each batch so that the cache adapts to changes in language or topic.
_DECAY_FACTOR = 0.98

# Vocabulary files map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(code)
        if code in _NON_PRINTABLE_BYTES
        else code
    )
    for code in range(256)
)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON file to the executors. Defaults to ``DEFAULT_TOKENIZER`` in $TOKENIZER_DIR.

    Only plain byte-level BPE tokenizers are accepted, since others would split texts differently.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    contents = file.read_text(encoding="utf-8")
    if not _is_plain_byte_bpe(json.loads(contents)):
        raise InputError(f"{file} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(contents)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    return (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported_options)


class PiecewiseEncoder:
    """Caching text encoder. ``encode_piece`` is called only on cache misses, with the piece in the vocabulary's alphabet."""

    def __init__(self, encode_piece: Callable[[str], Sequence[int]], config: dict):
        self._encode_piece = encode_piece
        self._specials = {
            token["content"].encode(): [token["id"]] for token in config["added_tokens"]
        }
        self._cutter = PreTokenizer(self._specials)
        self._known = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.float32)

    def encode(self, texts: TextBatch) -> pa.Array:
        """Return a list of token ids for each text. Invalid UTF-8 bytes are decoded as the replacement character."""
        texts = texts.as_valid_utf8()
        piece_bounds = self._cutter.cuts(texts)
        num_cached = len(self._known)
        # Put cached pieces first so that they keep their dictionary indices and new pieces are appended.
        pieces = pa.concat_arrays(
            [self._known, to_binary_array(texts.data, piece_bounds)]
        ).dictionary_encode()
        ids_by_piece = pa.concat_arrays(
            [self._ids, self._ids_of(pieces.dictionary[num_cached:])]
        )
        self._remember(
            pieces.dictionary,
            ids_by_piece,
            np.bincount(
                pieces.indices[num_cached:].to_numpy(), minlength=len(ids_by_piece)
            ),
        )
        ids, bounds = flat_lists(ids_by_piece.take(pieces.indices[num_cached:]))
        return to_list_array(ids, bounds[np.searchsorted(piece_bounds, texts.bounds)])

    def _remember(self, pieces: pa.Array, ids: pa.Array, counts: np.ndarray) -> None:
        """Update the cache, evicting the least frequently used pieces when it exceeds its size limit."""
        frequencies = counts.astype(np.float32)
        frequencies[: len(self._uses)] += _DECAY_FACTOR * self._uses
        if (cache_bytes := pieces.nbytes + ids.nbytes) > _REMEMBERED_BYTES:
            capacity = len(frequencies) * _REMEMBERED_BYTES // cache_bytes
            top_indices = np.sort(np.argpartition(-frequencies, capacity)[:capacity])
            pieces = pieces.take(top_indices)
            ids = ids.take(top_indices)
            frequencies = frequencies[top_indices]
        self._known, self._ids, self._uses = pieces, ids, frequencies

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        ids, bounds = array("i"), array("i", [0])
        for piece in pieces.to_numpy(False):
            ids.extend(
                self._specials.get(piece)
                or self._encode_piece(charmap_decode(piece, None, BYTE_TO_UNICODE)[0])
            )
            bounds.append(len(ids))
        return to_list_array(np.asarray(ids), np.asarray(bounds))


def pack_ids(ids: str | Column) -> Column:
    """Pack token id lists into binary as little-endian unsigned 32-bit integers. A null list produces empty bytes."""

    @arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        values, bounds = flat_lists(id_lists)
        return to_binary_array(values.astype("<u4"), 4 * bounds).cast(pa.binary())

    return pack(ids)
