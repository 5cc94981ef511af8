"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package. Its task-side code travels with the tasks, so
executors need NumPy, pandas, PyArrow and tokenizers, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
