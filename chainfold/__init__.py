"""Index smart-contract logs into typed event tables on Spark and aggregate them into current state."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the package by value so that executors can run Python tasks without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
