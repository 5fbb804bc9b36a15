"""Sluicebox turns landed CRM, ERP, billing and ads exports into clean, typed tables on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle UDF helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
