"""Operators that turn raw text into training data for language models. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so they ship with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
