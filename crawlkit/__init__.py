"""crawlkit: crawl and link analytics as Spark DataFrame jobs.

Functions that run inside Python tasks on executors are shipped by value, so
executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
