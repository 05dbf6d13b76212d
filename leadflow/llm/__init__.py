"""Training-data operators: filtering, deduplication, tokenizing, packing and search.

Functions that run inside Spark tasks are sent to the executors by value, so a
cluster needs no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
