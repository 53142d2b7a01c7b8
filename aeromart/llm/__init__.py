"""Text corpus preparation for LLM training: filtering, scanning, search and sequence packing.

Each operator takes DataFrames and column names. Operators that add columns overwrite any input
column of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
