"""Operators that prepare text corpora for training language models.

Nothing else in tripmart depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need numpy and pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
