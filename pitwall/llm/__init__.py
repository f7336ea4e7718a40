"""Operators that transform a table of documents into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Columns added by an operator replace input columns
of the same name, and all other columns pass through unchanged. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
