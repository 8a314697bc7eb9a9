"""A Spark warehouse for networks of particle and climate sensors."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python helpers that run inside tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
