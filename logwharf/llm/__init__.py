"""Operators that prepare a text corpus for training language models.

Documents are rows with a ``doc_id`` (long) and a ``text``. Null text is treated as an empty string, and invalid
UTF-8 as U+FFFD. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
