"""Purchase propensity on Spark: predict next week's household purchases from a transaction log."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few numeric helpers used on executors are serialized with each task.
# Executors then need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
