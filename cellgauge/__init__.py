"""KPIs, anomaly detection and dashboard queries for mobile networks, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that functions running in Python workers are serialized with their
# tasks. Executors then need NumPy and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
