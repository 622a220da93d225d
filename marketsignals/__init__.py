"""News and price analytics on Spark: corpus building, text and price features, and model studies."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
