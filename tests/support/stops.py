"""Fault injection that simulates a node failure at a chosen step of a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(
    owner: type, method: str, call: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Inject a crash at invocation number ``call`` of ``method`` and assert the block reaches it.

    The crash occurs just before the method runs, or just after it if ``after`` is set.
    """
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) < call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped("Stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises(Exception, match="Stopped by the test"):
            yield
