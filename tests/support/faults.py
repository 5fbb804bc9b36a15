"""Fault injection for simulating a crash partway through a job."""

from __future__ import annotations

import itertools
from contextlib import AbstractContextManager
from unittest import mock


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def crash_after_call(
    target: object, attribute: str, call_number: int
) -> AbstractContextManager:
    """Patch a function to raise ``SimulatedCrash`` after its ``call_number``-th call completes."""
    original = getattr(target, attribute)
    counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == call_number:
            raise SimulatedCrash
        return result

    return mock.patch.object(target, attribute, wrapper)
