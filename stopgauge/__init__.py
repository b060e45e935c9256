"""Measure how much scheduled public transport serves a place.

``functions``  column expressions: text parsing, exact sums, projection, geometry
``sources``    readers and writers: CSV folders, zips, GeoPackages, table namespaces
``operators``  DataFrame-to-DataFrame transformations
``plans``      jobs that combine operators and publish tables
``streaming``  jobs that update tables incrementally as files arrive
``queries``    every job and report as a function of ``(spark, data_dir)``
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run inside tasks are serialized with them.
# Executors then need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
