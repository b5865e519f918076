"""Text corpus preparation for language model training.

Each module implements one operator, and ``jobs`` applies them to the corpus tables. A *document*
is a row with an integer ``doc_id`` and a ``text``; null text is treated as empty. A *word* is a run
of characters other than ASCII whitespace. Operators that add columns overwrite existing columns
of the same name and pass all others through. Empty inputs produce empty results.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
