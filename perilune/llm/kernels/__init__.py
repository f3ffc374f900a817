"""Compute kernels that run within a single task on bounded batches.

This package is pickled by value and sent to executors, so it must not import the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
