"""Operators that prepare text and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
