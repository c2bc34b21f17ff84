"""tracehound: security analytics on network flows and web access logs, built on Spark.

The package turns raw traffic data (access-log lines as bytes, flow CSV rows as text,
flow files dropped into a stream directory) into typed tables, flags outliers with a
distributed Isolation Forest, trains and applies a gradient-boosted flow classifier,
scores flow streams with Structured Streaming, and builds investigation reports.

Layout:
  sources/    readers for the raw inputs (tables, CSV uploads, log lines)
  functions/  column expressions shared by the operators (decoding, number parsing, math)
  operators/  DataFrame -> DataFrame building blocks (parsing, features, forest, reports)
  plans/      end-to-end jobs over a folder of input tables, one function per job
  streaming/  the alert stream: file source, scoring, idempotent batch sinks
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run on executors (pandas UDFs, grouped maps) are
# shipped by value, so Python workers need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
