"""Convert receipt files into balanced, review-only ledger proposals with Apache Spark."""

import sys

from pyspark import cloudpickle

from tillroll.rules import Rules

__all__ = ["Rules"]

# Pickle the few Python helpers that tasks use by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
