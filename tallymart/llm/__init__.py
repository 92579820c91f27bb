"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, null text is treated as empty, each input row produces one output row, other
columns pass through, and output columns overwrite input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
