"""Store analytics on Spark.

A library of DataFrame operators for a small online store: catalog import and
search, order intake and pricing, the pay / pick-up / deliver lifecycle with its
escrow settlement, user account checks, and sales reports. Every operator maps
DataFrames to DataFrames and leaves physical planning to Catalyst.
"""

import sys

# Functions run in Python workers (vectorised UDFs, stateful stream
# functions) are pickled by value, so workers need not have this package
# installed; a deployment that ships it is unaffected.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__all__ = ["session", "schema"]
