"""Market-data and trading analytics for Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the package's Python UDFs by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
