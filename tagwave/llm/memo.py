"""What a Python worker remembers: memo tables of bounded size, and tools for as long as a stage uses them."""

from __future__ import annotations

import functools
from collections.abc import Callable, Hashable

from pyspark import TaskContext


class Memo(dict):
    """Computes a missing value once and remembers it.

    The table starts over when it holds ``size`` entries, so it cannot outgrow
    a worker's memory. Keys longer than ``longest`` are computed but not kept.
    """

    def __init__(self, compute: Callable, size: int = 600_000, longest: int = 64):
        super().__init__()
        self._compute, self._size, self._longest = compute, size, longest

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(key) <= self._longest:
            if len(self) >= self._size:
                self.clear()
            self[key] = value
        return value


_tools: dict[tuple, tuple[int | None, object]] = {}


def for_stage(make: Callable) -> Callable:
    """Makes a tool once per worker and keeps it while tasks of one stage, or the next, ask for it.

    Spark uses its workers again for later stages. When a stage asks for a tool, those
    that only earlier stages have used are let go, with all that they remember.
    """

    @functools.wraps(make)
    def tool(*args: Hashable):
        context, key = TaskContext.get(), (make, args)
        stage = context.stageId() if context else None
        for other in [k for k, (used, _) in _tools.items() if used != stage and k != key]:
            del _tools[other]
        made = _tools[key][1] if key in _tools else make(*args)
        _tools[key] = (stage, made)
        return made

    return tool
