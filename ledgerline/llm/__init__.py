"""Operators that prepare text corpora for language-model training.

Each module holds one operator over tables of documents, web pages,
conversations or vectors; ``queries`` applies them to whole tables with
production settings.  Functions that run on the workers are pickled by value,
so a cluster needs the package on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
