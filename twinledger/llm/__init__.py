"""Text corpus preparation for language model training: filtering, deduplication, search and packing.

Documents are rows with an integer `doc_id` and a `text`. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the array kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
