"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; intermediate tables go to the
session's shared checkpoint folder (see :mod:`skyledger.llm.tables`).
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need only the
# third-party libraries, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
