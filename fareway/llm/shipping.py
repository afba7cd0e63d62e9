"""Send this package's Python functions to executors that don't have it installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of a module whole, so that workers need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
