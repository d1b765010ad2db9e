"""Operators for preparing language-model training data from a table of documents."""

import sys

from pyspark import cloudpickle

# Ship the functions of this package by value, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
