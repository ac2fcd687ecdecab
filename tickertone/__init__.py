"""Post sentiment, minute prices and price forecasts on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialized with their
# tasks. The package then only needs to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
