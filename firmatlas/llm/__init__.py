"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its operators read only the columns they specify, so
extra input columns are safe regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
