"""A Spark-native loader: read sources, land raw tables, shape, gate and upsert.

Task-side Python (the few ``mapInPandas`` helpers) is pickled by value, so
executors need no copy of this package installed.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
