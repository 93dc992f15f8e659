"""Preparing text for language-model training: filtering, deduplication, scanning, scoring and mixing.

Every module offers an operator on DataFrames and one function of
``(spark, folder)`` that applies it to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
