"""Fault injection for interrupting a job partway through a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tendermill.sources.files import Location


@contextmanager
def stopped_after(moves: int) -> Iterator[None]:
    """Simulate a storage outage after ``moves`` file moves and assert that the enclosed job fails."""
    original_move_to = Location.move_to
    move_counter = count()

    def move_or_fail(source: Location, target: Location) -> None:
        if next(move_counter) >= moves:
            raise OSError("storage is unreachable")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="unreachable"
    ):
        monkeypatch.setattr(Location, "move_to", move_or_fail)
        yield
