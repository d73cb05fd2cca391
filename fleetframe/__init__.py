"""Spark jobs over the recorded container-engine traffic of a fleet of hosts.

``functions`` contains column expressions, ``operators`` DataFrame transformations,
``sources`` all storage I/O, ``streaming`` the streaming jobs, ``learning`` the ML models,
and ``plans`` the runnable jobs that combine them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialized with each task
# and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
