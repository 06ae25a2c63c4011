"""ledgerflow: loan schedules, daily stock bars, wide-column cell tables, log streams and
topic models as plain Spark DataFrame functions.

Every operator takes and returns DataFrames and is built from Spark SQL expressions, joins,
aggregations, windows, Structured Streaming or MLlib, so the same code runs on a laptop and on a
cluster. Jobs in :mod:`ledgerflow.plans` compose the operators with sources and sinks.
"""

__version__ = "0.1.0"
