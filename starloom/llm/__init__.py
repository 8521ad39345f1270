"""Preparation of text corpora and embeddings for training language models.

Functions that run in Spark's Python workers travel with their tasks, so executors need
numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
