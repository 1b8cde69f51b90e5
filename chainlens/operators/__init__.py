"""Reusable DataFrame operators the reports are composed of."""

import sys

from pyspark import cloudpickle

# The operators' Python functions travel inside the tasks, so executors need no copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
