"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or vectors), with a
general interface of its own. ``queries`` applies the operators to the tables
of a folder and returns compact per-document results. Nothing else in the
library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
