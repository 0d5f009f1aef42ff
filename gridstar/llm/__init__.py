"""Operators that prepare training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an operator
treats null text as empty, ignores other columns regardless of their names, produces a separate result for each row
even if its id is null or duplicated, and returns empty output for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
