"""Ship Python code that runs inside Spark tasks with the job itself.

Functions handed to ``mapInArrow`` are pickled by reference to their module by
default, which requires the package to be installed on every executor.
Registering a module here pickles its functions by value instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_job(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
