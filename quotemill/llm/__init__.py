"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- empty input produces empty output;
- extra columns are passed through, unless replaced by an output column of the same name;
- a null ``doc_id`` sorts last, and rows with the same ID and text get the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
