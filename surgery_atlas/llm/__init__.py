"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Serialise this package's code with task closures, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
