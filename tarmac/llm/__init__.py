"""Operators that prepare text corpora for language-model training, and the queries that apply them.

Functions of this package travel to Spark's Python workers with the job, so executors don't need the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
