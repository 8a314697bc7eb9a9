"""Every job and report as a function of a session and a data folder, with the usual parameters as defaults.

The folder is a snapshot (see `sensorlake.sources.snapshot`); reports that read only the warehouse also accept the root
of a lake. Nothing in the folder is changed: a job that writes restores what it needs into a lake of its own.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """All queries by name."""
    found = {}
    for entry in pkgutil.iter_modules(__path__):
        if not entry.ispkg:
            module = importlib.import_module(f"{__name__}.{entry.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    found[name] = function
    return found
