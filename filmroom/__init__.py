"""Prepare, train on and score large labelled chest image archives with PySpark."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy helpers with the tasks that call them, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
