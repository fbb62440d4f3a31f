"""Text corpus preprocessing for language-model training.

A corpus is a DataFrame with the columns ``doc_id`` and ``text``. Unless documented otherwise,
operators treat null text as empty, return a result for every input row (including duplicates and
null ids), and return an empty result for empty input. An operator that adds columns overwrites
those of the same name and preserves all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
