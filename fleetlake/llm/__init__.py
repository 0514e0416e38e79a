"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and beside it
the query that applies the operator to the ``documents`` or ``conversations``
table of a lake root. A null text counts as an empty one everywhere.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks travel with the job, so
# executors need no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
