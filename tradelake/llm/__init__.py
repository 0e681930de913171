"""Operators that prepare text for language-model training, each a DataFrame transform.

Every operator takes and returns DataFrames and keeps its own real output (texts, spans,
token ids); ``queries`` derives compact digests of them over whole tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks that call them, so
# executors need Python and the listed libraries but not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
