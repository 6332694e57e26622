"""LLM training data preparation: filtering, deduplication, tokenization and sequence packing."""

import sys

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
