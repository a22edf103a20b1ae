"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators read only ``doc_id`` and ``text``, so extra columns may
have any name. Null text is treated as an empty string. Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
