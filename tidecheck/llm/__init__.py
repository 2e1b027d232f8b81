"""Text preprocessing for LLM training: filtering, deduplication, labeling and tokenization.

Every operator except the web page operator takes a DataFrame with an integer ``doc_id`` and a
string ``text``. All handle edge cases the same way unless their docstrings say otherwise:

* Null text is treated as empty. Text is never truncated.
* Other columns pass through regardless of name. An input column with the same name as an output
  column is overwritten.
* Each input row produces one output row, and duplicate rows get identical results.
* Rows with a null ``doc_id`` are excluded from cross-document comparisons: they are left
  unchanged and never cause another row to be treated as a duplicate.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
