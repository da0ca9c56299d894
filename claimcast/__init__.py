"""Predict claim costs from wide tables of categorical and continuous features, using Spark."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
