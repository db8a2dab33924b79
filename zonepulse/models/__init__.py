"""Fit, score and explain demand models."""

from pyspark import cloudpickle

from zonepulse.models import batches

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(batches)
