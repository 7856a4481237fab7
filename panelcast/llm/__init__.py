"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package, so it can be omitted from a deployment.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers are serialized with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
