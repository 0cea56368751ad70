"""Fault injection for interrupting a job just before a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from fleetfeed.storage import Storage


@contextmanager
def stopping_before_update(number: int) -> Iterator[None]:
    """Interrupt the `number`th table update after its rows are written but before it commits."""
    original_move = Storage.move
    update_counter = count(1)

    def move_or_raise(storage: Storage, source: str, target: str) -> None:
        if next(update_counter) == number:
            raise InterruptedError
        original_move(storage, source, target)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Storage, "move", move_or_raise)
        yield
