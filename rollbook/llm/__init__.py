"""Operators that prepare a text corpus for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Per-document operators are
column functions that return a struct, which avoids name collisions with the caller's columns.
Cross-document operators take and return DataFrames and scan their input more than once, so pass
them a materialized table. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need dependencies such as numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
