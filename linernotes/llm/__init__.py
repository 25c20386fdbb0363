"""Jobs that turn web pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Its README describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is serialised with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
