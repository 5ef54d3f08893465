"""Stock-count analytics on Spark.

Takes the raw logs of shelf counts (first counts, "SBC") and their verification
recounts ("CC"), prepares them into one typed count table, and computes worker
KPIs, where and in which products discrepancies concentrate, stock probably
misplaced on a neighbouring shelf, the time lost to recounting, and what to fix
first.  Every operator is a function from DataFrames to DataFrames built from
Spark's own joins, windows and aggregations.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run on executors travel there whole, so the
# package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
