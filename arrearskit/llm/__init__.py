"""Operators for preparing language-model training text from tables of documents, pages and vectors.

Each module holds one operator; ``queries`` applies them to whole tables.
Functions that run inside tasks are shipped with the job, so executors need no
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
