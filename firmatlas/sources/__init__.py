"""Readers for dump archives, CSV extracts, geographic reference data and stored tables."""

import sys

from pyspark import cloudpickle

# The file readers are the only Python code that runs on executors. Pickling them by value ships their code
# with each task, so executors only need PySpark and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
