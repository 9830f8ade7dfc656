"""Preparing text corpora for language-model training: privacy, deduplication, filtering, scoring and mixing."""

import sys

from pyspark import cloudpickle

# Functions and models go to the workers whole, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
