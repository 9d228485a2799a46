"""Serialization support for running NumPy helpers on executors that do not have Larder installed."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
