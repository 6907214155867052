"""Batch and streaming PySpark jobs for vehicle sales, a support desk, takeaway orders and playlists."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
