"""Telemetry analytics on Spark: ingest, prepare, cluster in tiers, score and query sensor readings."""

import sys

__version__ = "0.1.0"

# The few steps that run Python inside tasks (Arrow-batched mapInPandas and
# stateful stream functions) are shipped to executors by value, so the
# package need not be installed on every executor.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
