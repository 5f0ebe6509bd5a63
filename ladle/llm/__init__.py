"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with ``doc_id`` (an integer) and ``text``. Unless documented
otherwise:

* null text is treated as an empty string, and empty input produces an empty result;
* each input row produces one output row, with its other columns unchanged. An input column with
  the same name as an output column is overwritten;
* "earlier" means a smaller ``doc_id``. Null IDs sort last, and different texts with the same ID
  are ordered by a hash of the text;
* rows with the same ID and text are treated as one document, and each gets that document's result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
