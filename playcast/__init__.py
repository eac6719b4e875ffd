"""Feature engineering and distributional forecasting for player-tracking data, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the small amount of task-side Python code by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
