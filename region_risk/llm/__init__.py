"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this package. Its task code is pickled by value, so executors
need NumPy, PyArrow, ``tokenizers`` and ``zstandard`` installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
