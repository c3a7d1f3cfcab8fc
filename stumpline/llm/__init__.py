"""Prepare a text corpus for training language models.

The operators take *documents*: any DataFrame with ``doc_id`` and ``text`` columns. Unless
documented otherwise, every operator follows these rules:

- Null text is treated as an empty string, and text is never truncated.
- Every row is a separate document, even if it is a duplicate or its ``doc_id`` is null.
- Extra columns pass through, but are overwritten by output columns of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
