"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators read only the columns they reference, so other columns can have any name. Intermediate
results are written to the session's `spark.checkpoint.dir`, so losing an executor only requires
rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
