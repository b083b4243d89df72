"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, it returns one row per input row, adds its output columns and follows these
rules:

- Null text is treated as an empty string. Text is never truncated.
- Duplicate rows are preserved and get identical results. Empty input produces empty output.
- Other columns pass through, including nulls. Output columns overwrite any with the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
