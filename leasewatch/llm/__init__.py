"""Operators that prepare text corpora for training language models.

Unless documented otherwise, an operator reads only the ``doc_id`` and ``text`` columns, treats null
text as empty, and returns an empty result for empty input. Texts are never truncated: a task
processes a few hundred kilobytes at a time, or a single text if it is larger than that.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
