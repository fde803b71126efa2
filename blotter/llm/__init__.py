"""Prepare text corpora for language-model training: filter, deduplicate, mix, encode and search.

Text operators take a DataFrame with `doc_id` (an integer) and `text`. They preserve other input
columns and add their output columns, overwriting any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
