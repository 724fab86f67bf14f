"""Operators that prepare text for training language models: filtering, deduplication, archiving and packing.

Nothing else in the library depends on this package. Its task code is pickled by value, so executors need NumPy and
PyArrow (and ``tokenizers`` for packing) but do not need the library installed.

All operators follow these rules:

- Null text is treated as an empty string.
- Operators that add columns preserve all rows and other columns. An existing column with the same name is replaced.
- Ids need not be unique. Each row is evaluated on its own text, and rows with the same id and text get the same result.
- A row with a null id cannot be referenced, so it is never marked as a duplicate or as the original of one.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
