"""Operators that prepare a text corpus for training a language model.

They take documents with a bigint ``doc_id`` and a ``text`` column, and read only the columns
named in their docstrings, so other columns may have any name. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
