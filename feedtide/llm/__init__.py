"""Operators that turn a corpus of documents into training data for language models.

Nothing else in feedtide depends on this package. ``queries`` applies each operator to a dataset
folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need to import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
