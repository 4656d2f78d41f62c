"""NumPy kernels that run inside Spark tasks, each on one bounded-size block of data.

They import only NumPy, Arrow and each other, and are pickled by value with the calling task, so
this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
