"""Operators for preparing language-model training data.

Functions that run inside tasks travel with the job, so executors need
numpy and pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
