"""Operators that prepare a text corpus for training a language model.

They cover quality, language and URL filtering, near-duplicate detection for texts and vectors,
search, scoring, tokenisation and packing. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
