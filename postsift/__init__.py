"""Collect, index, search and summarise short posts on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Arrow UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
