"""Operators that prepare a text corpus for training a language model.

There are two kinds:

- Row-level operators process each text independently and append columns to the input. An input column
  with the same name as an output column is overwritten; all others pass through, whatever their names.
- Cross-row operators read only the id and the text or vector, and return one row per input row.

All operators treat null text as empty, accept null or duplicate ids, and return an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
