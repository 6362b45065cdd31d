"""Movie catalog, feedback and recommendation jobs on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialized with their
# tasks. Executors then need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
