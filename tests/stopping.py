"""Inject a mid-job failure to simulate a cluster crash."""

from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stops_after(owner, name: str, calls: int = 1):
    """Patch ``owner.name`` to raise after ``calls`` completed calls, and expect the job to fail."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_then_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setattr(owner, name, call_then_fail)
        yield
