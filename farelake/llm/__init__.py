"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless an operator says otherwise, a *document* is a row
with ``doc_id`` and ``text``, null text is treated as empty, and a *word* is a run of characters other than ASCII
whitespace. Other columns pass through, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
