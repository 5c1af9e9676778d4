"""Fault injection that simulates a node failure partway through a job."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from unittest.mock import patch

from tillbook.sources.filesystem import Folder


class Stopped(Exception):
    """Simulated failure that aborts the job."""


def fail_on_move(should_fail: Callable[[str], bool]) -> AbstractContextManager:
    """Patch ``Folder.move`` to raise :class:`Stopped` instead of moving if ``should_fail(target)`` is true."""
    original_move = Folder.move

    def move_or_fail(folder: Folder, source: str, target: str) -> None:
        if should_fail(target):
            raise Stopped(target)
        original_move(folder, source, target)

    return patch.object(Folder, "move", move_or_fail)
