"""Preparing text corpora for language-model training: language identification, duplicate
removal, decontamination, tokenization, extraction and search, each as Spark jobs over whole
tables. Nothing else in the library depends on this subpackage."""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to the tasks by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
