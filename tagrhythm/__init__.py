"""Calendar models and risk curves for building sensors, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers that run inside tasks by value, so executors
# need NumPy and Arrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
