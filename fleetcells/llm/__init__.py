"""Operators that prepare a text corpus for training language models. See this package's README.md for a list.

Unless documented otherwise, each operator takes documents with `doc_id` and `text`, and

- ignores all other columns, regardless of name,
- treats null text as empty and never truncates text,
- returns one row per input row, so duplicates are preserved and empty input gives empty output, and
- accepts null ids, which sort last when ids are compared.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
