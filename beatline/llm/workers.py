"""Large helpers that a Python worker keeps from task to task, one at a time.

Spark reuses its Python workers, so a helper that is costly to make can serve many tasks. Steps of other
kinds run in the same workers later, and would find their memory taken by helpers that nobody needs.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_KEPT: dict[str, Any] = {}


def kept(name: str, make: Callable[[], Any]) -> Any:
    """The helper that this worker has under ``name``; if it must be made, the one before it goes."""
    if name not in _KEPT:
        let_go()
        _KEPT[name] = make()
    return _KEPT[name]


def let_go() -> None:
    """Free the helper of an earlier step. Steps that keep none call this before their own work."""
    if _KEPT:
        _KEPT.clear()
        give_back()


def give_back() -> None:
    """Return memory that is free but still held, at the end of a task: an idle worker would keep it from all others."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
