"""Operators that turn a web crawl into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
