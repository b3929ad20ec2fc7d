"""What a Python worker keeps from task to task."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

Model = TypeVar("Model")
_held: dict[tuple, object] = {}


def held(load: Callable[..., Model], *arguments: Hashable) -> Model:
    """``load(*arguments)``, computed once in a worker and kept until it needs another model.

    Workers serve one job after the other. They let go of a model before they load the
    next, so that they never hold two.
    """
    key = load, arguments
    if key not in _held:
        _held.clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
        _held[key] = load(*arguments)
    return _held[key]
