"""Fault injection for simulating a job crash at a specific point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise instead of running on its nth call, and assert the block raises."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
