"""tideline: event-stream analytics as composable Spark DataFrame operators.

Modules:

- ``sources``: declared-schema readers for logs, text, CSV tables, topics and catalogs.
- ``operators``: running aggregates, windows, joins, ranking, lateness,
  alerts and event patterns as ``DataFrame -> DataFrame`` functions.
- ``functions``: column expressions and user-defined functions.
- ``sinks``: keyed stores, tables and topics the results are written to.
- ``streaming``: the Structured Streaming forms of the jobs.
- ``plans``: ready-made jobs over the platform's logs.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (pandas UDFs, applyInPandas scans) are
# serialized with their code, so executors need no installed copy of the
# package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
