"""Operators that prepare text for training language models.

This is the only package that requires the ``llm`` extra; nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
