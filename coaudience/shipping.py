"""Lets executors run task code without having this package installed."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module so that its functions are pickled by value instead of by reference.

    Functions that run on executors may then use their own module and installed libraries, but
    nothing else from this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
