"""Preparation of training text for language models.

Each module holds one operation over a table of documents: it takes a
DataFrame and parameters and returns a DataFrame. ``jobs`` applies them to
the ``documents`` table of a warehouse folder.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, so these need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
