"""Operators that prepare text and vectors for training language models.

Each module holds one operator and the thin query over the stored tables that
applies it. Functions that run inside tasks are shipped to the workers by
value, so executors need numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
