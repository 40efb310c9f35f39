"""Spark jobs for processing labelled messages, logon events, incident questions and sensor streams."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy, pandas and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
