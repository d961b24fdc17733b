"""Fault injection for simulating a job crash between two writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tripmart.sources.warehouse import Table, Warehouse


@contextmanager
def stop_before(warehouse: Warehouse, write: str, table: Table) -> Iterator[None]:
    """Patch the method named by ``write`` to fail for ``table``, and assert that the block raises."""
    original_write = getattr(warehouse, write)

    def write_or_fail(target: Table, *args, **kwargs):
        if target == table:
            raise RuntimeError("stopped on purpose")
        return original_write(target, *args, **kwargs)

    with patch.object(warehouse, write, write_or_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
