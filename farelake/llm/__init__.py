"""Text corpus preparation for language model training: filtering, deduplication, scanning and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns, and ignore any columns they don't reference.
Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import farelake

# Pickle library code by value so that it ships with each task and executors don't need farelake installed.
cloudpickle.register_pickle_by_value(farelake)
