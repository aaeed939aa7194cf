"""Traffic reports, table statistics, text mining and price models as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value, so executors need numpy, pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
