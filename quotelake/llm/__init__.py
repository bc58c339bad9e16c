"""Preparing text corpora for language-model training: filtering, deduplication, packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text`` (other
columns are ignored unless a docstring says otherwise) and reads whole texts. Functions
that take ``(spark, folder)`` apply an operator to ``<folder>/documents.parquet`` or
``<folder>/pages.parquet`` with its production parameters.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
