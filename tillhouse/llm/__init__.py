"""Text corpus preprocessing for language model training.

All operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow these rules:

* Null text is treated as empty and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
* Every row is a separate document, even if its ``doc_id`` is null or duplicated. Null ids sort last.
* Other columns are ignored or passed through. A column with the same name as an output column is overwritten.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
