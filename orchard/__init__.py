"""orchard: Spark-native analytics for operating-room schedules, shop and wholesale
sales, crawled book-award pages and multivariate time series.

Every public function takes and returns Spark DataFrames (or takes a SparkSession
and a data folder, for the ready-made jobs in :mod:`orchard.jobs`).  The heavy
work stays in Spark's JVM operators; Python only runs inside tasks where Spark
has no built-in (HTML parsing and small per-series matrix solves).
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python tasks are shipped by value, so
# executors do not need the package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["jobs"]
