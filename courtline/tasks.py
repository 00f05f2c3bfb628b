"""Shipping Python task code to executors.

Functions that run inside Spark tasks (``mapInPandas``, grouped pandas
functions, streaming state functions) are pickled by value, so executors
need neither an installed copy of this package nor a ``--py-files`` zip.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
