"""Arrays and priority queues that spill to disk when they exceed a task's memory budget.

Spill files are anonymous and private to a task, so they are removed when it ends and a retry starts from a clean state.
"""

from __future__ import annotations

import os
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import IO

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class SpillWorkspace:
    """A memory budget and a mounted ``folder`` to spill to. Without a folder, all data stays in memory."""

    folder: str | None
    memory_bytes: int = 128 << 20

    @property
    def block(self) -> int:
        """The number of elements to process at a time."""
        return max(self.memory_bytes >> 11, 2)

    def holds(self, num_bytes: int) -> bool:
        """Return whether one array or queue may keep ``num_bytes`` in memory. Several share the budget at a time."""
        return self.folder is None or num_bytes <= self.memory_bytes // 6

    def new_file(self) -> IO[bytes]:
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        if self.holds(size * np.dtype(dtype).itemsize):
            return np.zeros(size, dtype)
        with self.new_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def concatenated(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate one or more arrays of the same dtype, spilling to a memory-mapped file if needed."""
        chunks, buffered, num_bytes = iter(chunks), [], 0
        for chunk in chunks:
            buffered.append(chunk)
            num_bytes += chunk.nbytes
            if not self.holds(num_bytes):
                with self.new_file() as file:
                    file.writelines(
                        array.tobytes() for array in chain(buffered, chunks)
                    )
                    file.flush()
                    return np.asarray(np.memmap(file, chunk.dtype, "r"))
        return np.concatenate(buffered)


class BandQueue:
    """A monotone priority queue of tuples, stored as the columns of integer matrices with the key in row 0.

    Keys are range-partitioned into bands at ``edges``. Each band is FIFO, so a stable sort of the popped tuples
    orders them by key and then by insertion order. Blocks that exceed the memory budget spill to disk.
    """

    def __init__(
        self, edges: np.ndarray, width: int, dtype: DTypeLike, workspace: SpillWorkspace
    ):
        self._edges, self._space = edges, workspace
        self._empty = np.empty((width, 0), dtype)
        self._bands: list[deque[np.ndarray | tuple[int, int]]] = [
            deque() for _ in edges[1:]
        ]
        self._resident = 0
        self._file: IO[bytes] | None = None

    def close(self) -> None:
        if self._file:
            self._file.close()

    def has(self, band: int) -> bool:
        return bool(self._bands[band])

    def push(self, tuples: np.ndarray) -> None:
        """Append tuples to their bands. The tuples must be sorted by key."""
        for band, block in self._stored(tuples):
            self._bands[band].append(block)

    def push_front(self, tuples: np.ndarray) -> None:
        """Prepend tuples to their bands. The tuples must be sorted by key."""
        for band, block in self._stored(tuples):
            self._bands[band].appendleft(block)

    def pop(self, band: int, min_tuples: float) -> np.ndarray:
        """Pop blocks from the front of a band until at least ``min_tuples`` are collected or the band is empty."""
        blocks, queue = [self._empty], self._bands[band]
        while queue and min_tuples > 0:
            blocks.append(self._loaded(queue.popleft()))
            min_tuples -= blocks[-1].shape[1]
        return np.concatenate(blocks, axis=1)

    def _stored(
        self, tuples: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray | tuple[int, int]]]:
        bounds = np.searchsorted(tuples[0], self._edges.astype(tuples.dtype))
        for band in np.flatnonzero(np.diff(bounds)).tolist():
            block = tuples[:, bounds[band] : bounds[band + 1]].astype(self._empty.dtype)
            if self._space.holds(self._resident + block.nbytes):
                self._resident += block.nbytes
                yield band, block
            else:
                self._file = self._file or self._space.new_file()
                yield band, (
                    self._file.seek(0, os.SEEK_END),
                    self._file.write(block.tobytes()),
                )

    def _loaded(self, block: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(block, np.ndarray):
            self._resident -= block.nbytes
            return block
        offset, size = block
        self._file.seek(offset)
        return np.frombuffer(self._file.read(size), self._empty.dtype).reshape(
            len(self._empty), -1
        )
