"""Operators that turn web pages and raw documents into training data for language models.

The rest of the library does not depend on this package. Row-wise operators return their input
with additional columns, replacing any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
