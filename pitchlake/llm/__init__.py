"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, fingerprint, pack and archive a table of documents. Unless
documented otherwise, they read only ``doc_id`` (an integer) and ``text``, so other columns may have
any name. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
