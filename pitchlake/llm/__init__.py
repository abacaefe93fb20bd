"""Transformations that turn a raw text corpus into training data for language models.

Inputs are DataFrames with an integer ``doc_id`` and a ``text`` column. Texts are processed in
full, regardless of length. No other part of the library imports this package. Its task code is
pickled by value, so executors need numpy, pandas, pyarrow, tokenizers and xxhash but do not need
this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
