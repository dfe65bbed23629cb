"""Text and embedding preprocessing for language model training. The rest of the library does not depend on it.

Text operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, they ignore all other columns regardless of name, return one row per input row (including duplicates),
and return no rows for empty input. Each text is processed in full by a single task, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
