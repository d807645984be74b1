"""Serialization of Python code for executors that do not have the library installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's or package's functions by value instead of by reference, so they ship with tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
