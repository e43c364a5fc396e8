"""Distributed building blocks: reductions, gradients, descent, joins and order statistics."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers that run inside tasks by value, so executors need NumPy and PyArrow
# installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
