"""Text corpus preparation for LLM training: cleaning, deduplication, mixing and output.

Operators take a DataFrame with ``doc_id`` and ``text`` (``url`` or ``html`` for web pages). Unless
documented otherwise, they preserve all input rows and columns, including duplicate rows. An output
column overwrites an input column of the same name, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
