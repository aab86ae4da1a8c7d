"""Serialization support for the few functions that run in Python workers."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's code by value with the tasks that use it, so executors do not need this package installed.

    Tasks must reference the module's functions directly. Referencing the module itself would also pull in its imports.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
