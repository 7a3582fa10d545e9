"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as an empty string.
- Extra columns do not affect an operator. An input column with the same name as an output column is overwritten.
- An empty input produces an empty result with the usual schema.
- Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only costs a retry.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only NumPy and PyArrow installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
