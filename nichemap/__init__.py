"""Classify creator accounts by the topics they post about, and build the required datasets and models."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run on executors are serialised with their tasks. The cluster
# then needs only this package's dependencies and can never run a stale copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
