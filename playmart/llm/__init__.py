"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. See its README for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with the tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
