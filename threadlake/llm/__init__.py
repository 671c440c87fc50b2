"""Prepare a corpus of documents for training language models.

Every operator takes and returns DataFrames. Unless documented otherwise, it returns one row per
input row with additional columns, overwriting any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
