"""Operators that turn a corpus of documents and conversations into training data.

Document operators take a DataFrame with an integer `doc_id` column and a `text` column, and share
these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null `doc_id` is treated as the largest id, so that document is never chosen as the original.
- Rows with the same `doc_id` and text are duplicates of one document. Rows that share only the
  `doc_id` are distinct documents, and neither takes precedence.
- Extra columns are unrestricted. Operators that add columns pass them through, overwriting any
  whose name collides with an output column. Operators that return their own schema ignore them.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
