"""Fault injection helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillhouse.sources.warehouse import Warehouse


@contextmanager
def failing_write(table_name: str) -> Iterator[None]:
    """Inject a failure after the table's files are written, and assert that the block raises it."""
    original_write = Warehouse._write

    def write_then_fail(table, *args):
        original_write(table, *args)
        if table.name == table_name:
            raise OSError("simulated outage")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated outage"
    ):
        patch.setattr(Warehouse, "_write", staticmethod(write_then_fail))
        yield
