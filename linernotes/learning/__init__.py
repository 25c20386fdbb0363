"""Models trained on warehouse data, each evaluated on held-out reviews."""

from pyspark import cloudpickle

from linernotes.learning import kernels

# Pickle the kernels by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(kernels)
