"""Flat array representations of text and word batches, so tasks avoid Python loops over characters or words."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class TextBatch:
    """Texts stored in a contiguous UTF-8 buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        values = [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]
        return cls(
            b"".join(values), lengths_to_offsets([len(value) for value in values])
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def as_valid_utf8(self) -> TextBatch:
        """Return the batch with invalid UTF-8 sequences replaced by U+FFFD."""
        column = to_binary_array(self.data, self.bounds)
        try:
            column.cast(pa.large_string())
        except pa.ArrowInvalid:
            return TextBatch.of(
                pa.array([text.decode(errors="replace") for text in column.to_pylist()])
            )
        return self

    def words(self, separators: bytes = WHITE_SPACE) -> WordBatch:
        """Split each text into non-empty words on the ``separators`` bytes, lowercasing ASCII letters."""
        in_word = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        mid_word = np.zeros(len(in_word) + 1, bool)
        mid_word[1:-1] = in_word[:-1] & in_word[1:]
        mid_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        stops = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        words_and_gaps = to_binary_array(
            self.data.lower(),
            np.append(np.stack([starts, stops], axis=1), len(in_word)),
        )
        values = words_and_gaps.take(np.arange(0, 2 * len(starts), 2))
        return WordBatch(values, starts, stops, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class WordBatch:
    """The words of a text batch and their byte ranges. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    values: pa.Array
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, hashing each distinct word only once."""
        encoded = self.values.dictionary_encode()
        unique_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        return unique_hashes[encoded.indices.to_numpy()]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_binary_array(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column to (values, offsets), the inverse of ``to_list_array``. Null lists are treated as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(False), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )
