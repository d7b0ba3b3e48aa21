"""Detect close encounters between vessels in AIS position reports with PySpark."""

import sys

from pyspark import cloudpickle

from closequarters.study import DEFAULT_STUDY, Study

__all__ = ["DEFAULT_STUDY", "Study"]

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
