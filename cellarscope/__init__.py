"""Cluster tabular measurements and evaluate how well the clusters match a known grade."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side functions by value so that executors need NumPy, pandas and PyArrow, but do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
