"""Operators that prepare a text corpus for training language models.

They take DataFrames with the columns ``doc_id`` (bigint) and ``text``, and select those two first, so extra
columns cannot cause name collisions. Null text is always treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
