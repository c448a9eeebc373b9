"""reelstats: batch and streaming analytics over users rating movies, built on Spark.

The library is a set of DataFrame functions. Every function takes the caller's
SparkSession or DataFrames and returns lazy DataFrames; none of them creates,
configures or stops a session, and none collects table rows to the driver.

Sub-packages:

* ``sources``   -- typed table scans, ``::`` delimited text, Parquet sinks.
* ``functions`` -- column expressions: usable ratings, titles, genres, profiles.
* ``operators`` -- reusable relational building blocks (statistics, ranking,
  deduplication, sketches, graph and similarity operators, rating models).
* ``plans``     -- the named jobs a data team runs, one function per job taking
  ``(spark, base)`` where ``base`` is the folder holding the input tables.
* ``streaming`` -- Structured Streaming jobs over delivered rating files.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Spark tasks (pandas UDFs, grouped-map and stateful
# functions) are shipped with their code, so executors need no installed copy
# of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
