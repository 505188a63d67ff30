"""Structured Streaming forms of the jobs: raw landing, the hourly series and trade metrics.

The stateful functions of these modules run in Python workers.  They are
pickled by value, so executors need numpy and pandas but not an installed
copy of this package.
"""

from pyspark import cloudpickle

from marketlens.streaming import pairstate

cloudpickle.register_pickle_by_value(pairstate)
