"""Text corpus preparation for language model training: cleaning, scoring, searching, mixing, sharding and packing."""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the array code with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
