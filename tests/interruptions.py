"""Fault injection that simulates a process crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_call(
    owner: object, method: str, number: int, afterwards: bool = False
) -> Iterator[None]:
    """Patch a method to raise ``Stopped`` in place of call ``number`` (1-based), or after it if ``afterwards``."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) != number:
            return original_method(*args, **kwargs)
        if afterwards:
            original_method(*args, **kwargs)
        raise Stopped

    with mock.patch.object(owner, method, inject_failure):
        yield
