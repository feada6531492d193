"""Operators that turn raw text into training data for language models.

Text operators read the columns `doc_id` (an integer) and `text`. Token ids are represented as *packed ids*:
a single binary value of little-endian unsigned 32-bit integers, readable with `numpy.frombuffer`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
