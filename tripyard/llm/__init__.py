"""Operators for preparing text and vectors as model training data."""

import sys

from pyspark import cloudpickle

# Python workers need the code of these modules; ship it with the task (by value) so that
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
