"""Operators that prepare a corpus for language-model training: filter, deduplicate, mix, format and pack."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and the other dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
