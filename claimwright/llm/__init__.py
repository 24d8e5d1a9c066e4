"""Operators that prepare a text corpus for training a language model.

Documents are any DataFrame with the columns ``doc_id`` (long) and ``text`` (string). In all operators, null text is
treated as empty, texts are never truncated, and words are delimited by ASCII whitespace. Operators that add columns
overwrite existing columns of the same name and preserve all others.

``queries`` applies each operator to the tables in a data directory. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
