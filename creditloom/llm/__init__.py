"""Operators that turn a text corpus into training data for language models.

They take DataFrames with the columns ``doc_id`` and ``text``, and share these conventions:

* Null text is treated as empty, and text is never truncated.
* Other columns are never read, regardless of name. Filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Each operator documents how it handles ties, null ids and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
