"""Prepare a text corpus for language model training.

The operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. They all
process the full text and treat null text as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
