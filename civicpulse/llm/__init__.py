"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
binds them to a data folder with production parameters. Operators that run
Python on the executors ship this package's code with their tasks.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
