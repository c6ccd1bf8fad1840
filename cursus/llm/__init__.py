"""Prepare a text corpus for language-model training: filter, deduplicate, sanitise, mix and tokenise it.

`queries` contains the entry points that take a data directory. Every other module takes and returns DataFrames or
columns. Nothing else in `cursus` depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
