"""Operators that turn a raw text corpus into training data for language models.

Input documents have the schema ``(doc_id, text)``, with integer ids. Unless documented otherwise, null text is
treated as empty, long text is not truncated, every input row produces one output row even if its id is null or
duplicated, empty input produces empty output, and extra columns are ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
