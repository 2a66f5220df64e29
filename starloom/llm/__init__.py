"""Operators that prepare a text corpus for training language models.

The input is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns may have any
names: reporting operators ignore them, and operators that return documents pass them through.
Each text is processed in full regardless of length, so it must fit in a single task's memory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
