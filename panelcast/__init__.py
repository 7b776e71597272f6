"""panelcast: forecasting keyed hourly time series on Spark.

Landed readings and feed responses become a validated, gap-free hourly panel;
the panel becomes calendar, physical, lag and rolling features; a pooled ridge
model is fitted on a chronological split and scored against a persistence
forecast; metrics and diagnostics come back as DataFrames.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (pandas UDFs, mapInPandas functions) is
# shipped with the task, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["config"]
