"""Training corpus preparation: filtering, deduplication, tokenization, packing, sharding and search.

The operators take and return DataFrames. `corpus` documents their shared edge case handling, and `queries`
applies each of them to a folder of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
