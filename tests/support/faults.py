"""Fault injection for testing job failure and recovery."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

_FAULT_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(owner: object, name: str, after: bool = False) -> Iterator[None]:
    """Patch a function to raise before or after it runs, and assert that the block fails."""
    original = getattr(owner, name)

    def inject_fault(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise OSError(_FAULT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        patch.setattr(owner, name, inject_fault)
        yield
