"""Text preprocessing for language model training: filtering, deduplication, tokenization and sharding.

The operators take DataFrames; ``queries`` applies them to a directory of tables. The rest of ``matinee`` does not
depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
