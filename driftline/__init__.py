"""Event-feed analytics on Spark: joins, windows and alerts over feeds that arrive out of order."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the Python helpers that run inside tasks by value, so that executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
