"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Spark's Python workers.  Sending their
# code with the task means that executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
