"""Structured Streaming jobs that update stored tables incrementally.

Meter files arrive days late and out of order, and this must not affect results. No job sets a
watermark, since that would drop late rows. Job state is kept in Spark's state store, and each
micro-batch looks up only its own keys and writes only what it changes. Cost therefore scales with
the batch size, not the history. Use the RocksDB state store from the recommended settings.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
