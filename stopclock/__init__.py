"""Transit punctuality analytics on Apache Spark.

``sources`` reads feeds and timetables and stores tables, ``functions`` holds column expressions,
``operators`` holds DataFrame transformations, ``plans`` and ``streaming`` are the batch and streaming
jobs that populate a warehouse directory, and ``queries`` binds each report to such a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
