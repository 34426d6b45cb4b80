"""Prepare text corpora for language model training: extraction, filtering, deduplication and tokenisation.

All operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and follow these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- A document is identified by its (id, text) pair. Rows that share both are the same document: they get the same
  result and are not treated as duplicates of each other. Rows that share only the id are different documents.
- Documents are ordered by ``doc_id``, nulls last, with a hash of the text as the tiebreaker.
- Extra columns never affect a result. When an operator returns the input columns, any that collide with an
  output column are replaced, and all others pass through regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its array code without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
