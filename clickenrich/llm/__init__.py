"""Preparation of text corpora for language-model training.

Every module is one operator on plain DataFrames; ``jobs`` applies them to
tables in a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
