"""Operators that prepare a text corpus for training language models.

Input documents have an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an operator
returns one row per input row, including duplicates, with its output columns added. Input columns with the
same name are replaced, null text is treated as an empty string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
