"""What a Python worker keeps between its tasks: one thing at a time, so that stages do not add up."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa

_kept: dict[Hashable, Any] = {}


def keep(key: Hashable, build: Callable[[], Any]) -> Any:
    """The thing kept under ``key``; built first if the worker keeps another one or none."""
    if key not in _kept:
        forget()
        _kept[key] = build()
    return _kept[key]


def forget() -> None:
    """Free what an earlier stage left; for stages that keep nothing themselves."""
    _kept.clear()
    give_back()


def give_back() -> None:
    """Return freed memory to the system, where the C library can: a worker that waits for its next
    task would hold on to it while others need it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def keeps_nothing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over a task's batches that starts and leaves its worker without memory to spare."""

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        forget()
        yield from task(batches)
        give_back()

    return run
