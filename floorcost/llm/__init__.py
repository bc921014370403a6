"""Text preprocessing for language model training: filtering, deduplication, scoring and mixing.

All operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

* Null text is treated as an empty string, and text is never truncated.
* Documents are identified by the composite key (``doc_id``, ``text``), so IDs may be null or
  duplicated. Rows with the same key get the same result.
* Other columns are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
