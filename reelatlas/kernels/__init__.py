"""NumPy and Arrow kernels that run inside Spark tasks on blocks of bounded size.

Spark partitions the rows into blocks; these functions only do the numerical work. They import nothing from the rest
of the library and are pickled by value, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
