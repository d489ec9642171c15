"""Text and embedding preprocessing for language model training.

Operators take DataFrames of documents (``doc_id``, ``text``, ``source``) or of embeddings
(``vec_id``, ``embedding``). ``queries`` applies each of them to a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
