"""Ingest, clean, store, archive and analyse application logs in a data lake with Spark."""

import sys

from pyspark import cloudpickle

from loglake.lake import Lake

__all__ = ["Lake"]

# Pickle the few functions that run in Python workers by value, so this package does not have to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
