"""Fault injection helpers that crash a job immediately before or after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from slopefit.sources.journal import Journal


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def _crash_on_append(number: int, committed: bool) -> Iterator[None]:
    original_append = Journal.append
    call_counter = count(1)

    def append_or_crash(journal: Journal, record: dict) -> int:
        if next(call_counter) != number:
            return original_append(journal, record)
        if committed:
            original_append(journal, record)
        raise SimulatedCrash

    with patch.object(Journal, "append", append_or_crash):
        yield


def stopping_before_commit(number: int = 1):
    """Crash commit `number` (1-based) after its data is written but before its journal record."""
    return _crash_on_append(number, committed=False)


def stopping_after_commit(number: int = 1):
    """Crash after commit `number` (1-based) succeeds but before it is acknowledged to the job."""
    return _crash_on_append(number, committed=True)
