"""Text indexing and flight delay analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the few NumPy-based functions that run in tasks are
# serialized with them, and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
