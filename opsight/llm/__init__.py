"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with the columns `doc_id` and `text`. A column added by an operator
overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
