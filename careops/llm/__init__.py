"""Operators that prepare text corpora for language model training. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise, words are
split on ASCII whitespace, null text has no words, and empty input produces empty output. Operators that return the
input rows pass extra columns through, overwriting any that have the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
