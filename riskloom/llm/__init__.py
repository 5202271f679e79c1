"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Text operators take a DataFrame of documents with a bigint ``doc_id`` and a string ``text``. Other
columns are not read, so they may contain nulls and have any name. Texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
