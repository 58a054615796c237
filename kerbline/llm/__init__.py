"""Prepare text corpora for language model training: filter, deduplicate, decontaminate and mix.

Document operators expect a bigint ``doc_id`` and a string ``text``. Both are nullable, and
neither needs to be unique. Operators that add columns overwrite existing columns of the same
name and pass all other columns through unchanged.

Texts, words and n-grams are identified by 64-bit hashes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
