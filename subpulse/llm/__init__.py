"""Operators that prepare large text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Task functions travel with their job, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
