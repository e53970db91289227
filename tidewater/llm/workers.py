"""Objects that a Python worker keeps between the tasks it runs."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

_STORE = "tidewater_worker_objects"


def kept(name: str, make: Callable):
    """The object called ``name``, made by ``make()`` on first use in this process.

    Functions reach the workers by value, with fresh module globals for every
    task, so what later tasks should find again is kept in a module of its own.
    """
    store = sys.modules.setdefault(_STORE, types.ModuleType(_STORE))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)
