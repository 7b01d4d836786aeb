"""The wavelet matrix (Claude, Navarro and Ordóñez, 2015) and the token shard file format built on it.

A sequence of w-bit values is stored as w bit planes. Each plane holds the next lower bit of every value, after the
values have been stably sorted by the previous bit. Rank and select on the planes support random access, range counts
and occurrence lookups, each in w steps and without decoding the sequence.

A file consists of a ``<4sIQQ`` header (magic, planes, documents, tokens) and one checksummed Zstandard frame. The frame
contains the document ids and token counts as little-endian 64-bit integers, a null mask with one byte per document
(1 for a null id), and the planes as little-endian 64-bit words, most significant plane first.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard

from tillhouse.errors import StorageError
from tillhouse.llm.arrays import lengths_to_offsets

_HEADER, _MAGIC = struct.Struct("<4sIQQ"), b"TWM1"


@dataclass(frozen=True)
class BitPlane:
    """A bit vector packed into 64-bit words, with at least one trailing padding bit. Queries take and return arrays."""

    words: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, 8 * (len(bits) // 64 + 1) - len(packed))).view("<u8")
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words)).astype(np.uint32)

    def unpacked(self, size: int) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6].astype(np.int64) + np.bitwise_count(
            self.words[positions >> 6] & masks
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self._ones_before)) - self._ones_before
        )
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        words = self.words[word_indices] if bit else ~self.words[word_indices]
        remaining = ranks - prefix_counts[word_indices]
        positions = 64 * word_indices
        for half in (32, 16, 8, 4, 2, 1):
            lower_counts = np.bitwise_count(words & np.uint64((1 << half) - 1))
            in_upper = remaining >= lower_counts
            words = np.where(in_upper, words >> half, words)
            remaining = remaining - in_upper * lower_counts
            positions = positions + in_upper * half
        return positions


class WaveletMatrix:
    """A wavelet matrix over a sequence of ``size`` non-negative integers."""

    def __init__(self, planes: Sequence[BitPlane], size: int):
        self.planes, self.size = planes, size
        zero_counts = [
            size - int(np.bitwise_count(plane.words).sum()) for plane in planes
        ]
        self._levels = list(zip(reversed(range(len(planes))), planes, zero_counts))

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = (values & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes, len(values))

    def values(self) -> np.ndarray:
        """Decode the full sequence. Inverting the sorts is much faster than calling ``access`` on every position."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane, num_zeros in reversed(self._levels):
            bits = plane.unpacked(self.size)
            parent_values = np.empty_like(values)
            parent_values[np.flatnonzero(~bits)] = values[:num_zeros]
            parent_values[np.flatnonzero(bits)] = values[num_zeros:] | (1 << shift)
            values = parent_values
        return values.astype(np.int32)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int32)
        for _, plane, num_zeros in self._levels:
            bits = plane.get(positions)
            ranks = plane.rank(positions)
            values = 2 * values + bits
            positions = np.where(bits, num_zeros + ranks, positions - ranks)
        return values

    def counts(self, value: int, bounds: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``value`` between each pair of consecutive bounds."""
        return np.diff(self._descend(value, bounds))

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        positions = np.arange(*self._descend(value, np.array([0, self.size])))
        for shift, plane, num_zeros in reversed(self._levels):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * num_zeros)
        return positions

    def _descend(self, value: int, positions: np.ndarray) -> np.ndarray:
        if not 0 <= value < 1 << len(self.planes):
            return np.zeros_like(positions)
        for shift, plane, num_zeros in self._levels:
            positions = (
                num_zeros + plane.rank(positions)
                if value >> shift & 1
                else positions - plane.rank(positions)
            )
        return positions


@dataclass(frozen=True)
class TokenShard:
    """A shard of consecutive documents, where document ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        sections = (
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            np.diff(self.bounds).astype("<i8"),
            self.doc_ids.is_null().to_numpy(False),
            *(plane.words for plane in self.tokens.planes),
        )
        body = zstandard.ZstdCompressor(write_checksum=True).compress(
            b"".join(section.tobytes() for section in sections)
        )
        return (
            _HEADER.pack(
                _MAGIC, len(self.tokens.planes), len(self.doc_ids), self.tokens.size
            )
            + body
        )

    @classmethod
    def from_bytes(cls, contents: bytes) -> TokenShard:
        try:
            magic, num_planes, num_docs, num_tokens = _HEADER.unpack_from(contents)
            body = zstandard.decompress(contents[_HEADER.size :])
        except (struct.error, zstandard.ZstdError) as error:
            raise StorageError(f"damaged token shard: {error}") from error
        if magic != _MAGIC or len(body) != 17 * num_docs + 8 * num_planes * (
            num_tokens // 64 + 1
        ):
            raise StorageError(
                "damaged token shard: its header does not describe its contents"
            )
        ids, lengths = np.frombuffer(body, "<i8", 2 * num_docs).reshape(2, -1)
        doc_ids = pa.array(ids, mask=np.frombuffer(body, bool, num_docs, 16 * num_docs))
        planes = np.frombuffer(body[17 * num_docs :], "<u8").reshape(num_planes, -1)
        return cls(
            doc_ids,
            lengths_to_offsets(lengths),
            WaveletMatrix([BitPlane(words) for words in planes], num_tokens),
        )
