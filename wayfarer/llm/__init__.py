"""Preparing text corpora for language-model training.

Each module is one operator on DataFrames; ``jobs`` applies them to a folder
of tables. Functions that run inside Spark's Python workers are shipped with
the job, so executors need numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
