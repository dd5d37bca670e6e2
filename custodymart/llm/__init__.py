"""Operators that turn a table of documents into training data for language models.

Each operator takes and returns DataFrames; :mod:`custodymart.llm.queries` applies them to a directory of tables.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
