"""Prepare a text corpus for language model training: extraction, filtering, deduplication and tokenization.

A corpus is a DataFrame with the columns `doc_id` and `text`. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
