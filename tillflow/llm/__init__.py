"""Operators that prepare a text corpus for training language models.

The rest of tillflow does not import this package. Unlike the rest, it runs Python on the executors,
which need numpy, pandas, pyarrow, tokenizers and xxhash.

Documents are rows with a ``doc_id`` and a ``text``. Null text is always treated as empty. An
operator that adds columns overwrites input columns of the same name and preserves all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
