"""Portfolio valuation and commodity price analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value, so executors need NumPy, pandas and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
