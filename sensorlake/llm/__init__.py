"""Operators for preparing language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame with
its parameters as keyword arguments. ``jobs`` applies them to the tables of a
data folder.

Functions that run in Python workers are shipped to them by value, so a cluster
needs numpy, pyarrow, pandas, regex and tiktoken on its workers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
