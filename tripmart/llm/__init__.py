"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Documents have an integer `doc_id` and a `text`; pages have `page_id`, `url` and `html`.
- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Unless documented otherwise, an operator returns one row per input row, including duplicates.
- Operators read only their documented columns, so other columns cannot collide with internal ones.
  When input columns are passed through, a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
