"""Fault injection: interrupt a job at a chosen call to simulate a node failure."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class SimulatedInterruption(Exception):
    """The job was stopped for the test."""


@contextmanager
def stopping_at(
    owner: object, name: str, raises: type[Exception] = SimulatedInterruption
) -> Iterator[None]:
    """Patch `owner.name` to raise `SimulatedInterruption` and assert that the block fails with `raises`."""

    def interrupt(*_, **__):
        raise SimulatedInterruption(name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(raises):
        patch.setattr(owner, name, interrupt)
        yield
